"""Framed weather text responses as tables.

A pull body holds 3 lead lines starting with ``#``, one line per minute with
27 whitespace-separated fields, and a closing ``#END`` line. Splitting is
done with native string and array functions on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlake.schemas import WEATHER_TEXT_FIELDS

LEAD_LINES = 3
TRAIL_LINES = 1


def data_lines(body: Column) -> Column:
    """Lines left after trimming the body and dropping the frame lines.

    The body is stripped of leading and trailing white space (newlines
    included), split at line feeds, and the first 3 and the last line are
    dropped. Bodies of 4 or fewer lines give an empty array.
    """
    stripped = F.regexp_replace(body, r"^\s+|\s+$", "")
    lines = F.split(stripped, "\n")
    keep = F.size(lines) - (LEAD_LINES + TRAIL_LINES)
    return F.when(keep > 0, F.slice(lines, LEAD_LINES + 1, keep)).otherwise(
        F.array().cast("array<string>")
    )


def line_fields(line: Column) -> Column:
    """A line trimmed and split on runs of white space (never an empty string)."""
    trimmed = F.regexp_replace(line, r"^\s+|\s+$", "")
    return F.filter(F.split(trimmed, r"\s+"), lambda s: s != "")


def line_station(line: Column) -> Column:
    """The station that a line begins with; null if it begins with no number."""
    return F.regexp_extract(line, r"^\s*(\S+)", 1).try_cast("long")


def framed_text_records(pulls: DataFrame, keep: tuple[str, ...] = ("request_id",), stations: Sequence[int] = ()) -> DataFrame:
    """One row per data line: ``keep`` columns, 0-based ``line_no`` and fields.

    With ``stations``, lines of other stations are left out before they are
    split. Lines are split inside their array, whose rows may at first be
    empty: Spark would otherwise split each line again for every later filter on
    one of its fields, and all lines of a body to see whether it has any.
    """
    lines = F.transform(data_lines(F.col("body")), lambda line, i: F.struct(i.cast("long").alias("line_no"), line.alias("line")))
    if stations:
        lines = F.filter(lines, lambda at: line_station(at["line"]).isin(*stations))
    records = F.transform(lines, lambda at: F.struct(at["line_no"].alias("line_no"), line_fields(at["line"]).alias("fields")))
    return pulls.select(*keep, F.inline_outer(records)).filter(F.col("line_no").isNotNull())


def has_data_lines(body: Column) -> Column:
    return F.size(data_lines(body)) > 0


def fields_to_columns(fields: Column) -> list[Column]:
    """The 27 named text columns of a well-formed line."""
    return [fields[i].alias(name) for i, name in enumerate(WEATHER_TEXT_FIELDS)]
