"""Properties: pruning does not change the training table; results do not depend on partitioning."""

from collections import Counter

from kerbside.operators import streets as S
from kerbside.operators import traffic as T
from kerbside.plans import features
from kerbside.plans import landuse as PL
from kerbside.sources import tables


def _bag(df):
    return Counter(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_training_table_same_with_and_without_pruning(spark, small_dir):
    pruned = features.build_training_table(spark, small_dir)
    counts = tables.counts(spark, small_dir)
    unpruned = features.join_profile(T.volume_profile(counts), PL.enriched(spark, small_dir))
    assert _bag(pruned) == _bag(unpruned)
    assert sum(_bag(pruned).values()) > 0


def test_pairs_do_not_depend_on_shuffle_partitions(spark, odd_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        got = []
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
            got.append(_bag(PL.pairs(spark, odd_dir, "intersects", S.clean_streets(tables.streets(spark, odd_dir)))))
        assert got[0] == got[1] and got[0]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_landuse_aggregates_follow_the_pairs(spark, odd_dir):
    from kerbside.schemas import LANDUSE_CODES

    pairs = PL.landuse_pairs_intersects(spark, odd_dir).collect()
    counts = {}
    for p in pairs:
        code = p.LandUse if p.LandUse in LANDUSE_CODES else "00"
        counts.setdefault(p.Segment_ID, Counter())[code] += 1
    wide = {r.Segment_ID: r for r in PL.landuse_counts(spark, odd_dir).collect()}
    assert set(wide) == set(counts)
    for seg, c in counts.items():
        assert [wide[seg][f"LandUse_{k}"] for k in LANDUSE_CODES] + [wide[seg]["LandUse_NULL"]] == \
            [c[k] for k in LANDUSE_CODES] + [c["00"]]
    summary = PL.landuse_summary(spark, odd_dir).collect()
    assert len(summary) == 12 * len(counts)
    for r in summary:
        total = sum(counts[r.Segment_ID].values())
        assert r.lots == counts[r.Segment_ID][r.code]
        assert abs(r.share - r.lots / total) < 1e-12
        assert r.percent == (200 * r.lots + total) // (2 * total)
    enriched = {r.record_no: r for r in PL.enrich_segments(spark, odd_dir).collect()}
    clean = {r.record_no: r.Segment_ID for r in S.clean_streets(tables.streets(spark, odd_dir)).collect()}
    assert set(enriched) == set(clean)
    for rec, seg in clean.items():
        e = enriched[rec]
        if seg in counts:
            total = sum(counts[seg].values())
            assert abs(e.LandUse_01 - counts[seg]["01"] / total) < 1e-12
        else:
            assert e.LandUse_01 is None and e.LandUse_NULL is None
