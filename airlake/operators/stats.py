"""Grouped correlation and least-squares regression as distributed aggregates.

Neither statistic ships a group's rows anywhere. Spark aggregates co-moments
per group with partial (map-side) aggregation, so one hot group costs no more
than a cold one; only one summary row per group reaches Python, where a 4x4
system is solved and the Student t and F tails are evaluated.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def nan_to_null(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)


def grouped_correlation(
    df: DataFrame, group: str, target: str, measures: Sequence[str]
) -> DataFrame:
    """Per group, Pearson r of ``target`` with each measure.

    Each r uses the rows where both values are non-null. It is null when fewer
    than two such rows exist or either side is constant over them, and is
    clamped to [-1, 1] against rounding.
    """
    y = F.col(target).cast("double")
    aggs = []
    for m in measures:
        x = nan_to_null(F.col(m).cast("double"))
        r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
        clamped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
        aggs.append(F.when(r.isNotNull(), clamped).alias(m))
    return df.groupBy(group).agg(*aggs)


def ols_moments(df: DataFrame, group: str, target: str, predictors: Sequence[str]) -> DataFrame:
    """Per group: n, means and centred co-moments of complete rows.

    ``S_i_j = n * covar_pop(x_i, x_j)``; centred moments keep precision when a
    predictor has a large mean and a small spread (pressure).
    """
    cols = [target, *predictors]
    clean = df.select(group, *[nan_to_null(F.col(c).cast("double")).alias(c) for c in cols])
    clean = clean.na.drop(subset=cols)
    n = F.count(F.lit(1))
    aggs = [n.alias("n"), F.avg(target).alias(f"mean_{target}")]
    aggs += [F.avg(p).alias(f"mean_{p}") for p in predictors]
    for i, a in enumerate(cols):
        for b in cols[i:]:
            aggs.append((F.covar_pop(a, b) * n).alias(f"S_{a}_{b}"))
    return clean.groupBy(group).agg(*aggs)


def _beta_fraction(a: float, b: float, x: float) -> float:
    """1 / (1 + d1 / (1 + d2 / (1 + ...))), the continued fraction of the incomplete beta function.

    Successive numerators and denominators follow one recurrence; dividing
    both by the newest denominator keeps them in range. The steps needed grow
    with the square root of the parameters.
    """
    above, below = (0.0, 1.0), (1.0, 1.0)
    for n in range(1, 1000 + int(20 * math.sqrt(max(a, b)))):
        m, odd = divmod(n, 2)
        if odd:
            term = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        else:
            term = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        up, down = above[1] + term * above[0], below[1] + term * below[0]
        if down == 0.0:
            down = 1e-300
        before, above, below = above[1] / below[1], (above[1] / down, up / down), (below[1] / down, 1.0)
        if abs(above[1] - before) <= 1e-15 * abs(above[1]):
            return above[1]
    raise ArithmeticError(f"the beta function's fraction does not converge at x={x}, a={a}, b={b}")


def regularized_beta(x: float, a: float, b: float) -> float:
    """Regularized incomplete beta I_x(a, b) by its continued fraction."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    front = math.exp(ln_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_fraction(a, b, x) / a
    return 1.0 - front * _beta_fraction(b, a, 1.0 - x) / b


def t_two_sided_p(t: float, df: float) -> float:
    """Two-sided p-value of Student t with ``df`` degrees of freedom."""
    if math.isinf(t):
        return 0.0
    return regularized_beta(df / (df + t * t), df / 2.0, 0.5)


def f_upper_p(f: float, d1: float, d2: float) -> float:
    """Upper-tail probability of F(d1, d2)."""
    if math.isinf(f):
        return 0.0
    if f <= 0.0:
        return 1.0
    return regularized_beta(d2 / (d2 + d1 * f), d2 / 2.0, d1 / 2.0)


def t_quantile(p_two_sided: float, df: float) -> float:
    """t with two-sided tail ``p_two_sided`` (0.05 gives the 97.5% point)."""
    lo, hi = 0.0, 1.0
    while t_two_sided_p(hi, df) > p_two_sided:
        hi *= 2.0
    for _ in range(200):
        mid = (lo + hi) / 2.0
        if t_two_sided_p(mid, df) > p_two_sided:
            lo = mid
        else:
            hi = mid
        if hi - lo <= 1e-13 * max(1.0, hi):
            break
    return (lo + hi) / 2.0


def _num(v: float | None) -> float | None:
    if v is None:
        return None
    v = float(v)
    return None if math.isnan(v) else v


def _div(a: float, b: float) -> float | None:
    if b == 0.0:
        if a == 0.0:
            return None
        return math.copysign(math.inf, a)
    return a / b


def solve_ols_summary(
    row: dict, target: str, predictors: Sequence[str], rank_tol: float = 1e-10
) -> list[dict]:
    """Fit statistics and per-term inference from one group's moments.

    Always fits an intercept (``const``). A rank-deficient design gives null
    estimates and statistics; when n <= k every value that divides by
    n - k is null.
    """
    k = len(predictors) + 1
    n = float(row["n"])
    df_resid = n - k
    df_model = float(k - 1)
    names = ["const", *predictors]
    out = {name: dict(coef=None, std_err=None, t=None, p_value=None, conf_low=None, conf_high=None) for name in names}
    fit = dict(
        R_squared=None, Adj_R_squared=None, F_statistic=None, Prob_F_statistic=None,
        Log_Likelihood=None, AIC=None, BIC=None,
        No_Observations=n, Df_Residuals=df_resid, Df_Model=df_model,
    )

    def s(a: str, b: str) -> float:
        key = f"S_{a}_{b}" if f"S_{a}_{b}" in row else f"S_{b}_{a}"
        v = row[key]
        return float("nan") if v is None else float(v)

    p = len(predictors)
    sxx = np.array([[s(predictors[i], predictors[j]) for j in range(p)] for i in range(p)])
    sxy = np.array([s(predictors[i], target) for i in range(p)])
    syy = s(target, target)
    mx = np.array([float(row[f"mean_{q}"]) for q in predictors])
    my = float(row[f"mean_{target}"])

    diag = np.diag(sxx)
    full_rank = bool(np.all(np.isfinite(sxx))) and bool(np.all(diag > 0)) and n >= k
    if full_rank:
        scale = np.sqrt(diag)
        corr = sxx / np.outer(scale, scale)
        full_rank = float(np.linalg.eigvalsh(corr).min()) > rank_tol
    if full_rank:
        inv = np.linalg.inv(sxx)
        b = inv @ sxy
        const = my - float(mx @ b)
        sse = max(syy - float(b @ sxy), 0.0)
        coefs = [const, *[float(v) for v in b]]
        for name, c in zip(names, coefs):
            out[name]["coef"] = c
        fit["R_squared"] = _num(1.0 - sse / syy) if syy > 0 else None
        llf = math.inf if sse == 0.0 else -n / 2.0 * (math.log(2.0 * math.pi) + math.log(sse / n) + 1.0)
        fit["Log_Likelihood"] = llf
        fit["AIC"] = 2.0 * k - 2.0 * llf
        fit["BIC"] = k * math.log(n) - 2.0 * llf
        if df_resid > 0:
            s2 = sse / df_resid
            if fit["R_squared"] is not None:
                fit["Adj_R_squared"] = 1.0 - (1.0 - fit["R_squared"]) * (n - 1.0) / df_resid
            f_stat = _div((syy - sse) / df_model, s2)
            fit["F_statistic"] = f_stat
            if f_stat is not None:
                fit["Prob_F_statistic"] = f_upper_p(f_stat, df_model, df_resid)
            var_b = s2 * np.diag(inv)
            var_const = s2 * (1.0 / n + float(mx @ inv @ mx))
            tq = t_quantile(0.05, df_resid)
            for name, c, v in zip(names, coefs, [var_const, *[float(x) for x in var_b]]):
                se = math.sqrt(max(v, 0.0))
                t = _div(c, se)
                out[name].update(
                    std_err=se,
                    t=t,
                    p_value=None if t is None else t_two_sided_p(t, df_resid),
                    conf_low=c - tq * se,
                    conf_high=c + tq * se,
                )
    return [{**fit, "x": name, **out[name]} for name in names]


REGRESSION_FIELDS = [
    "R_squared", "Adj_R_squared", "F_statistic", "Prob_F_statistic", "Log_Likelihood",
    "AIC", "BIC", "No_Observations", "Df_Residuals", "Df_Model",
]
TERM_FIELDS = ["coef", "std_err", "t", "p_value", "conf_low", "conf_high"]


def regression_schema(group: str) -> T.StructType:
    fields = [T.StructField(group, T.StringType())]
    fields += [T.StructField(f, T.DoubleType()) for f in REGRESSION_FIELDS]
    fields.append(T.StructField("x", T.StringType()))
    fields += [T.StructField(f, T.DoubleType()) for f in TERM_FIELDS]
    return T.StructType(fields)


def grouped_ols(df: DataFrame, group: str, target: str, predictors: Sequence[str]) -> DataFrame:
    """Per group, OLS of ``target`` on an intercept and ``predictors``.

    Groups without a complete row are omitted.
    """
    return fit_ols(ols_moments(df, group, target, predictors), group, target, predictors)


def fit_ols(moments: DataFrame, group: str, target: str, predictors: Sequence[str]) -> DataFrame:
    """The least-squares fit of each row of moments (see ``ols_moments``).

    One row per group and term (``const`` first), with the fit statistics
    repeated on each row.
    """
    schema = regression_schema(group)
    columns = [f.name for f in schema.fields]
    preds = list(predictors)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for rec in pdf.to_dict("records"):
                for r in solve_ols_summary(rec, target, preds):
                    rows.append({group: rec[group], **r})
            out = pd.DataFrame(rows, columns=columns)
            for f in schema.fields:
                if isinstance(f.dataType, T.DoubleType):
                    out[f.name] = out[f.name].astype("float64")
            yield out

    return moments.mapInPandas(solve, schema)


def nonfinite_to_text(df: DataFrame) -> DataFrame:
    """Every column as text: infinities as ``inf``, NaN and null as ``null``."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            text = (
                F.when(c.isNull() | F.isnan(c), F.lit("null"))
                .when((c == F.lit(float("inf"))) | (c == F.lit(float("-inf"))), F.lit("inf"))
                .otherwise(c.cast("string"))
            )
        else:
            text = F.coalesce(c.cast("string"), F.lit("null"))
        cols.append(text.alias(f.name))
    return df.select(*cols)
