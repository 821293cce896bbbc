"""Lenient parsing of text fields: trimmed, and null when the text is not a number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_double(c: Column) -> Column:
    """Text to double after trimming blanks; empty or unparseable text gives null."""
    return F.trim(c).try_cast("double")


def nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def to_long(c: Column) -> Column:
    """Text to a whole number after trimming; ``2.0`` counts as 2, ``2.5`` as null."""
    t = F.trim(c)
    d = t.try_cast("double")
    return F.coalesce(t.try_cast("bigint"), F.when(d == F.floor(d), d.try_cast("bigint")))


def to_int(c: Column) -> Column:
    return to_long(c).try_cast("int")
