"""Numbers in feed text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number; leaves out what casts also take, such as 12d, 0x1p3 and NaN.
DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def decimal_number(text: Column) -> Column:
    """The decimal number that ``text`` spells, as a double; null for any other text."""
    text = text.cast("string")
    return F.when(text.rlike(DECIMAL), text.try_cast("double"))
