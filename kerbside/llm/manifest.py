"""A Merkle manifest of a dataset: one root for all rows, and a proof for each.

Every row is a leaf.  Rows of one language form a binary tree in ``doc_id``
order; the languages' trees are the leaves of one more tree, whose top is the
root.  A node's digest is the SHA-256 of its children's digests.

The trees are kept in a store of records, each under the digest it belongs
to.  A record holds all digests of up to ``LEVELS`` levels beneath its own, so
a few look-ups lead from the root to any leaf: each takes the next digit of
the leaf's rank, notes the nodes that it passes by, and goes on to the child.
Read backwards, the nodes passed are the leaf's proof.  Requests for leaves of
one record travel together, which keeps them few where all paths begin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.llm.ranges import ordered_ranges
from kerbside.llm.tables import staged

#: Levels in a record: a digit of a rank has 2**LEVELS values.
LEVELS = 8
#: Parts of a row that its leaf covers, in this order.
PARTS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the joined parts, as lowercase hex."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf(**changed: Column) -> Column:
    """The digest of a row: each part as its length in bytes, a colon and its value; ``-`` where null."""
    text = [changed.get(c, F.col(c)).cast("string") for c in PARTS]
    return digest(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in text))


def ranked(leaves: DataFrame) -> DataFrame:
    """Add ``place``, a leaf's rank in its ``tree`` from 0 in order of ``doc_id``, then ``digest``, and ``last``, the highest there.

    Leaves are ranked within ranges of ids, then moved up by the number of
    those before, so no task sees a whole tree.
    """
    held = ordered_ranges(leaves, "doc_id", rows=2_000).number(leaves, "doc_id", "range")
    earlier = Window.partitionBy("tree").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = held.groupBy("tree", "range").agg(F.count("*").alias("n")).withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    before = before.withColumn("last", F.sum("n").over(Window.partitionBy("tree")) - 1).drop("n")
    within = Window.partitionBy("tree", "range").orderBy(F.col("doc_id").asc_nulls_first(), "digest")
    placed = held.withColumn("own", F.row_number().over(within) - 1).join(before, ["tree", "range"])
    return placed.withColumn("place", F.col("before") + F.col("own")).drop("range", "before", "own")


def _levels(run: Column, above: Column) -> Column:
    """The digests of ``run`` and of ``above`` levels over them; a last one without neighbour is a parent's only child."""
    def add(levels: Column, _: Column) -> Column:
        below = F.element_at(levels, -1)
        parents = F.sequence(F.lit(0), F.floor((F.size(below) - 1) / 2).cast("int"))
        return F.concat(levels, F.array(F.transform(parents, lambda k: digest(F.get(below, 2 * k), F.coalesce(F.get(below, 2 * k + 1), F.lit(""))))))

    return F.aggregate(F.slice(F.array(*map(F.lit, range(LEVELS))), F.lit(1), above), F.array(run), add)


def _passed(levels: Column, digit: Column) -> Column:
    """What stands before and after each node on the way up from child ``digit``; empty where nothing does."""
    def beside(level: Column, k: Column) -> Column:
        at = F.call_function("shiftright", digit, k)
        before = F.when(at % 2 == 1, F.get(level, at - 1)).otherwise("")
        after = F.when(at % 2 == 0, F.coalesce(F.get(level, at + 1), F.lit(""))).otherwise("")
        return F.struct(before.alias("before"), after.alias("after"))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), beside)


def _digit(place: Column, layer: int) -> Column:
    """Digits count from the leaves."""
    return F.shiftright(place, LEVELS * layer).bitwiseAND(F.lit(2**LEVELS - 1)).cast("int")


def grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The store of the trees over ``nodes`` (``tree``, ``place``, ``last``, ``digest``), and the trees' tops.

    The store is a table of records (``digest``, ``levels``) for each layer,
    the lowest first.  A tree that ends below the last layer goes on as a
    single node there.
    """
    nodes, store = nodes.withColumn("left", F.when(F.col("last") > 0, F.length(F.bin("last"))).otherwise(0)), []
    tallest = nodes.agg(F.max("left")).first()[0] or 0
    for _ in range(max(1, -(-tallest // LEVELS))):
        above = F.least("left", F.lit(LEVELS))
        runs = nodes.groupBy("tree", F.shiftright("place", LEVELS).alias("place")).agg(F.array_sort(F.collect_list(F.struct("place", "digest"))).alias("run"), F.max("left").alias("left"))
        records = staged(runs.select("tree", "place", (F.col("left") - above).alias("left"), _levels(F.col("run.digest"), above).alias("levels")))
        records = records.withColumn("digest", F.element_at("levels", -1)[0])
        # Repeated rows may give two runs the same content, hence the same digest.
        store.append(records.select("digest", "levels").dropDuplicates(["digest"]))
        nodes = records.select("tree", "place", "digest", "left")
    return store, nodes.select("tree", "digest")


def descend(requests: DataFrame, store: list[DataFrame], lowest: int = 0) -> DataFrame:
    """Lead ``requests`` down to layer ``lowest`` of the store.

    A request has the ``digest`` to start from, its ``path`` so far (a list of
    segments) and its ``place`` among the nodes of that layer.
    """
    for layer in reversed(range(lowest, len(store))):
        digit = _digit(F.col("place"), layer - lowest)
        requests = requests.join(store[layer], "digest").select(
            *(c for c in requests.columns if c not in ("digest", "path")), F.get(F.col("levels")[0], digit).alias("digest"),
            F.concat("path", F.array(_passed(F.col("levels"), digit))).alias("path"))
    return requests


def folded(start: Column, path: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(path, start, lambda node, x: digest(x["before"], node, x["after"]))


def proofs(docs: DataFrame, received: Column) -> DataFrame:
    """The proof of every row, and whether it holds for the row as received.

    ``docs`` needs the columns in ``PARTS``, of which any may be null.
    ``received`` is the leaf of a row as it was received, null if unchanged.
    Returns ``doc_id``, ``leaf``, ``subroot`` (the top of the language's
    tree), ``root``, ``path`` (what to put before and after each digest on the
    way up), ``folded_root`` and ``verified``.  Rows without ``doc_id`` come
    first in their tree, those without language form a tree of their own;
    repeated rows are leaves of their own with equal digests.  Other columns
    are not read.
    """
    tree = F.coalesce(F.concat(F.lit(":"), F.col("lang").cast("string")), F.lit(""))
    leaves = staged(docs.select(tree.alias("tree"), F.col("doc_id").cast("long").alias("doc_id"), leaf().alias("digest"), received.alias("received")))
    leaves = staged(ranked(leaves))
    store, tops = grow(leaves.select("tree", "place", "last", "digest"))

    languages = tops.select(F.col("tree").alias("language"), "digest", (F.row_number().over(Window.orderBy("tree")) - 1).cast("long").alias("place"))  # a row for each language
    languages = staged(languages)
    top, root = grow(languages.select(F.lit("").alias("tree"), "place", F.lit(languages.count() - 1).alias("last"), "digest"))
    whole = F.lit(getattr(root.first(), "digest", None)).cast("string")
    start = languages.select(F.col("language").alias("tree"), "place", F.col("digest").alias("subroot"), whole.alias("digest"), whole.alias("root"))
    start = staged(descend(start.withColumn("path", F.array().cast(f"array<{PATH}>")), top))

    asked = F.collect_list(F.struct("place", "doc_id", F.col("digest").alias("leaf"), "received"))
    requests = leaves.groupBy("tree", F.shiftright("place", LEVELS).alias("place")).agg(asked.alias("asked"))
    requests = descend(requests.join(start.drop("place"), "tree"), store, 1).join(store[0], "digest")

    def answer(x: Column) -> Column:
        segments = F.concat("path", F.array(_passed(F.col("levels"), _digit(x["place"], 0))))
        return F.struct(x["doc_id"].alias("doc_id"), x["leaf"].alias("leaf"), x["received"].alias("received"), F.flatten(F.reverse(segments)).alias("path"))

    found = requests.select("subroot", "root", F.explode(F.transform("asked", answer)).alias("x")).select("x.*", "subroot", "root")
    found = found.withColumn("folded_root", folded(F.coalesce("received", "leaf"), F.col("path")))
    return found.select("doc_id", "leaf", "subroot", "root", "path", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def proof_digest(path: Column) -> Column:
    """One digest for all siblings in a proof, from the leaf's to the root's."""
    return digest(F.array_join(F.transform(path, lambda x: F.concat(x["before"], x["after"])), ""))
