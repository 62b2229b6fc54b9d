from __future__ import annotations

import os
from pathlib import Path

import pytest

# Python workers import the library too.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [str(Path(__file__).resolve().parents[2]), os.environ.get("PYTHONPATH")]))

WORDS = "the river carries cold water past old stone walls while people walk home under grey evening skies and birds rest".split()


def prose(n: int, seed: int) -> str:
    """``n`` words in an order of their own, with sentences."""
    return " ".join(f"{WORDS[(i * i + seed * (i + 3)) % 20 - 1]}{i * seed % 97}{'.' if i % 9 == 8 else ''}" for i in range(n))


@pytest.fixture(scope="session")
def docs(spark):
    """Ordinary, empty, null, repeated and very long texts; columns named like results."""
    texts = [prose(120, 1), prose(120, 1), prose(119, 1) + " x", "", None, "  \n ", "word", "a b", prose(30_000, 7), "A\n\nb  c d", prose(60, 5), prose(200, 3) * 2]
    rows = [(i, t, ["a", "b", None][i % 3], i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:1] + [(None, "no id", "a", 0, "x")], "doc_id long, text string, source string, size long, shard string").repartition(3)
