"""Ingest raw count-export CSV lines: typed rows, a quarantine, Parquet by year.

Input is one row per physical line (file_name, line_no, line).  Blank lines
and header lines (a repeated header mid-file, or a first line starting with
a byte-order mark) are skipped.  Every other line is parsed by Spark's CSV
parser (``from_csv`` with a declared all-text schema, double quotes
escaping themselves), then checked: exactly fourteen fields, whole numbers
where the count table has integers.  Good lines become typed count rows;
the rest go to a quarantine table with their file, line number, text and
the reason.  All steps are row-local, so the job scales with the input and
needs no shuffle until the Parquet write partitions by year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.schemas import COUNT_COLUMNS, TRAFFIC_COUNTS

HEADER = ",".join(COUNT_COLUMNS)
BOM = "﻿"
N_FIELDS = len(COUNT_COLUMNS)
REQUIRED_INTEGERS = ["RequestID", "Yr", "M", "D", "HH", "MM"]
OPTIONAL_INTEGERS = ["Vol", "SegmentID"]
# Parse one field more than a valid line has, so extra fields are visible.
_RAW_SCHEMA = ", ".join(f"f{i} STRING" for i in range(N_FIELDS + 1))
_CSV_OPTIONS = {"escape": '"', "quote": '"', "mode": "PERMISSIVE",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
_INTEGER = r"^\s*[-+]?[0-9]+\s*$"


def _field_count(line: Column) -> Column:
    """Number of comma-separated fields, commas inside double quotes not counted."""
    unquoted = F.regexp_replace(line, r'"(?:[^"]|"")*"', "")
    return F.size(F.split(unquoted, ",", -1))


def _whole(text: Column, dtype: str) -> Column:
    return F.when(text.rlike(_INTEGER), F.trim(text).try_cast(dtype))


def parse_count_lines(lines: DataFrame) -> DataFrame:
    """Classify lines: adds ``status`` (valid / invalid), ``reason`` and typed count columns."""
    text = F.regexp_replace(F.col("line"), f"^{BOM}", "")
    kept = lines.withColumn("_text", text).filter(
        ~F.col("_text").rlike(r"^\s*$") & (F.col("_text") != HEADER)
    )
    parsed = kept.withColumn("_f", F.from_csv(F.col("_text"), _RAW_SCHEMA, _CSV_OPTIONS)).withColumn(
        "_n", _field_count(F.col("_text")))
    types = {f.name: f.dataType.simpleString() for f in TRAFFIC_COUNTS.fields}
    out = parsed
    checks = []
    for i, name in enumerate(COUNT_COLUMNS):
        raw = F.col(f"_f.f{i}")
        if name in REQUIRED_INTEGERS or name in OPTIONAL_INTEGERS:
            value = _whole(raw, types[name])
            ok = value.isNotNull() if name in REQUIRED_INTEGERS else (raw.isNull() | value.isNotNull())
            checks.append(F.when(~F.coalesce(ok, F.lit(False)), F.lit(f"bad {name}")))
        else:
            value = raw
        out = out.withColumn(name, value)
    reason = F.coalesce(
        F.when(F.col("_n") != N_FIELDS, F.format_string("%d fields", F.col("_n"))),
        *checks,
    )
    return out.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("invalid"))
    ).drop("_f", "_n", "_text")


def valid_rows(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("status") == "valid").select(
        "file_name", F.col("line_no").cast("int"), *COUNT_COLUMNS)


def quarantine_rows(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("status") == "invalid").select("file_name", "line_no", "line", "reason")


def write_raw_files(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Keep the raw CSV: each file's lines in line order, one folder per file name."""
    (lines.repartition("file_name").sortWithinPartitions("file_name", "line_no")
     .select("file_name", "line").write.mode(mode).partitionBy("file_name").text(path))


def ingest(lines: DataFrame, out_dir: str, writers_per_year: int = 8, mode: str = "errorifexists") -> dict[str, str]:
    """Write valid rows (Parquet partitioned by Yr), the quarantine and the raw CSV under ``out_dir``.

    Valid rows are shuffled on (Yr, a hash of their line) so each year is
    written by ``writers_per_year`` tasks: a busy year is not left to one
    task, and a task does not write a small file for every year.  ``mode``
    is the save mode of all three outputs; by default an existing output is
    an error, never replaced.
    """
    classified = parse_count_lines(lines)
    paths = {"valid": f"{out_dir}/counts", "quarantine": f"{out_dir}/quarantine", "raw": f"{out_dir}/raw_csv"}
    salt = F.pmod(F.xxhash64("file_name", "line_no"), F.lit(writers_per_year))
    valid = valid_rows(classified)
    valid.repartition(F.col("Yr"), salt).write.mode(mode).partitionBy("Yr").parquet(paths["valid"])
    quarantine_rows(classified).write.mode(mode).parquet(paths["quarantine"])
    write_raw_files(lines, paths["raw"], mode)
    return paths
