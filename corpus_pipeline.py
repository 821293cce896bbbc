"""From raw documents to packed training sequences, a stage at a time.

Each stage takes ``(spark, docs, data_dir)``.  ``run`` writes what a stage
returns as Parquet and hands it to the next, so a lost executor never sends
work back further than one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm import packing, quality_model
from kerbside.llm.near_duplicates import near_duplicates
from kerbside.llm.quality_rules import measured
from kerbside.llm.queries import METADATA, quality_machine
from kerbside.llm.tables import read, staged

#: Below this chance of being good a document goes.
LEAST_QUALITY = 0.5


def classify(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that the quality classifier rates as good."""
    machine = quality_machine(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
    return docs.where(quality_model.scorer(docs, machine, METADATA) >= LEAST_QUALITY)


def apply_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules."""
    return measured(docs, into="_rules").where("_rules.kept").drop("_rules")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Rows that share an id count as one document; those without an id stay.
    """
    kept = near_duplicates(docs).where("kept and doc_id is not null").select("doc_id").distinct()
    named = docs.where("doc_id is not null").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(docs.columns).unionByName(docs.where(F.col("doc_id").isNull()))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into sequences; returns each document's place."""
    return packing.pack(docs)


STAGES = [
    ("quality classifier", classify),
    ("quality rules", apply_rules),
    ("near-duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir))
    return docs
