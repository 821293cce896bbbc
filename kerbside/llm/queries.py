"""Each operator applied to the tables of a data folder.

Every function takes ``(spark, data_dir)``, reads whole tables and returns a
row for every document, page or find.  Tokenizer files come from the folder
that the environment variable TOKENIZER_DIR names, unless a path is given.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm import html_text, licenses, manifest, packing, phrases, piece_tokens, quality_model, restaurant_model, shards, token_files
from kerbside.llm.near_duplicates import near_duplicates
from kerbside.llm.quality_rules import measured
from kerbside.llm.tables import read
from kerbside.session import work_dir

#: A document counts as good from this score on.
GOOD = 0.7
METADATA = ("n_chars",)


def _held_out(doc_id: Column) -> Column:
    """One fold in four, for measuring the classifier; it never learns from it."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2


def quality_machine(docs: DataFrame, labels: DataFrame) -> quality_model.Machine:
    """The quality classifier, fitted to ``labels.quality`` outside the held-out fold."""
    labels = labels.where(~_held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    return quality_model.train(docs, labels, METADATA)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, and whether it counts as good."""
    docs = read(spark, data_dir, "documents")
    score = quality_model.scorer(docs, quality_machine(docs, read(spark, data_dir, "labels")), METADATA)
    scored = docs.select("doc_id", F.coalesce(_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license notice found in a document, with its place and coverage."""
    return licenses.find(read(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = html_text.extract(read(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, and the one that stands for it."""
    return near_duplicates(read(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in eight shards of near equal bytes."""
    placed = shards.balanced_shards(read(spark, data_dir, "documents"), 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures of every document and whether the quality rules keep it."""
    q = measured(read(spark, data_dir, "documents").select("doc_id", "text"))
    return q.select("doc_id", *(f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document goes when all are packed into training sequences, near-duplicates apart."""
    docs = read(spark, data_dir, "documents")
    # Texts without words have no near-duplicates, only equal copies.
    clusters = near_duplicates(docs).where("n_shingles > 0 and doc_id is not null").groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
    return packing.pack(docs, clusters=clusters)


def piece_round_trip(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Sums of every document's SentencePiece ids and of the text decoded from them."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_tokens.digests(piece_tokens.encode_and_decode(read(spark, data_dir, "documents"), model_file))


def token_file_round_trip(spark: SparkSession, data_dir: str, tokenizer: str | None = None, path: str | None = None) -> DataFrame:
    """Write all documents as token files in a new folder and sum up what is read back."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = path or f"{work_dir(spark)}/tokens/{uuid.uuid4().hex}"
    return token_files.digests(token_files.stored_tokens(read(spark, data_dir, "documents"), tokenizer, 1, path))


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document against the root of all, after one in seven was changed by one in ``n_chars``."""
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    received = F.when(changed, manifest.leaf(n_chars=F.col("n_chars").cast("long") + 1))
    found = manifest.proofs(read(spark, data_dir, "documents"), received)
    return found.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("path")).alias("proof_sha256"), "folded_root", "verified")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return phrases.collocations(read(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance of every document under a language model that learns from six in seven."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = restaurant_model.score(read(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
