"""Cutting a table into ordered ranges of one integer column, of near equal row counts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A row without a key comes before all others.
LOWEST = -float(2**63)


def position(column: str) -> Column:
    """The key as a double: it keeps the order, and only makes some distant keys equal."""
    return F.coalesce(F.col(column).cast("double"), F.lit(LOWEST))


@dataclass
class Ranges:
    """``starts``: the smallest position of each range after the first."""

    starts: list[float]

    @property
    def count(self) -> int:
        return len(self.starts) + 1

    def number(self, df: DataFrame, column: str, name: str) -> DataFrame:
        """Add the number of each row's range as column ``name``, found by binary search."""
        splits = [-float("inf"), *self.starts, float("inf")]
        if len(splits) < 3:
            return df.withColumn(name, F.lit(0))
        held = f"{name}_at"
        cut = Bucketizer(splits=splits, inputCol=held, outputCol=name)
        return cut.transform(df.withColumn(held, position(column))).drop(held).withColumn(name, F.col(name).cast("int"))


def ordered_ranges(df: DataFrame, column: str, rows: int = 20_000, most: int = 10_000) -> Ranges:
    """Quantiles of ``column`` that cut ``df`` into ranges of about ``rows`` rows, ``most`` ranges at most."""
    at = df.select(position(column).alias("at"))
    n = min(most, max(8, at.count() // rows))
    cuts = at.agg(F.percentile_approx("at", [k / n for k in range(1, n)], 20 * n)).first()[0] or []
    low = at.agg(F.min("at")).first()[0]
    return Ranges(sorted({x for x in cuts if x > low}))
