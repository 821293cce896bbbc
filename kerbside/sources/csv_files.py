"""CSV files whose text survives a round trip: blanks stay, quotes are doubled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_TEXT = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}


def write(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write with a header row; by default an existing ``path`` is an error."""
    df.write.mode(mode).options(**_TEXT).csv(path)


def read(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read what ``write`` wrote, line breaks inside values included."""
    return spark.read.schema(schema).options(**_TEXT, multiLine=True).csv(path)
