"""Traffic-level model: labels, split, preprocessing and multinomial logistic regression.

The fitted preprocessing is made only of standard MLlib stages (SQL
transformers holding the fitted constants, string indexers, one-hot
encoders, a vector assembler), so the whole ``PipelineModel`` saves and
loads with MLlib's own persistence and scores on executors with no Python.
Only fitted statistics and scalar counts reach the driver.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import IndexToString, OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.schemas import SHARE_COLUMNS

LEVELS = ["Low", "Medium", "High"]
CATEGORICAL = ["HH", "Season"]
SCALED = ["StreetWidt", "Number_Tra"] + SHARE_COLUMNS
LOG_SCALED = "SHAPE_Leng"
FLAG = "IsWeekend"
MODEL_INPUTS = ["HH", "Season", "StreetWidt", "Number_Tra"] + SHARE_COLUMNS + [FLAG, LOG_SCALED]
PREDICTION = "predicted_level"
FEATURES = "_features"

DEFAULT_LANES = 2.0
TEST_FRACTION = 0.25
SPLIT_SEED = 1
MAX_ITER = 500


def training_rows(training_table: DataFrame) -> DataFrame:
    """Rows with a matched street; missing lane counts default to two."""
    return training_table.filter(F.col("Segment_ID").isNotNull()).withColumn(
        "Number_Tra", F.coalesce(F.col("Number_Tra"), F.lit(DEFAULT_LANES))
    )


def volume_level(rows: DataFrame, vol: str = "Vol") -> DataFrame:
    """Add ``level`` from the z-score of ln(1 + Vol) over all rows with a volume.

    Low below -1, High from 1, else Medium; all Medium when the deviation is
    0; null when Vol is null.
    """
    v = F.log1p(F.col(vol))
    stats = rows.filter(F.col(vol).isNotNull()).agg(F.avg(v), F.stddev_pop(v)).first()
    mean, sd = stats[0], stats[1]
    if mean is None:
        return rows.withColumn("level", F.lit(None).cast("string"))
    if not sd:
        level = F.when(F.col(vol).isNotNull(), F.lit("Medium"))
    else:
        z = (v - F.lit(mean)) / F.lit(sd)
        level = (
            F.when(F.col(vol).isNull(), F.lit(None))
            .when(z < -1, F.lit("Low"))
            .when(z >= 1, F.lit("High"))
            .otherwise(F.lit("Medium"))
        )
    return rows.withColumn("level", level.cast("string"))


def _quotas(counts: dict[str, int], fraction: float) -> dict[str, int]:
    """Test rows per level: largest-remainder rounding of fraction * n per level,
    summing to ceil(fraction * N), each within 1 of its exact share."""
    frac = Fraction(fraction).limit_denominator(10 ** 6)
    total = sum(counts.values())
    target = math.ceil(frac * total)
    exact = {k: frac * n for k, n in counts.items()}
    base = {k: math.floor(x) for k, x in exact.items()}
    rest = target - sum(base.values())
    by_remainder = sorted(counts, key=lambda k: (-(exact[k] - base[k]), k))
    for k in by_remainder[:rest]:
        base[k] += 1
    return base


def stratified_split(labelled: DataFrame, fraction: float = TEST_FRACTION, seed: int = SPLIT_SEED,
                     buckets: int = 64, label: str = "level") -> DataFrame:
    """Add ``split`` ('train' or 'test') with exact per-label test quotas.

    Rows are ranked by a seeded hash of their content, so the result does
    not depend on partitioning; identical rows are interchangeable.  The
    hash also spreads each label over ``buckets`` groups: per-bucket counts
    (a table of labels x buckets rows) give each bucket its rank offset, and
    rows are ranked only within their bucket, so no label is ever sorted in
    a single task.
    """
    cols = [c for c in labelled.columns]
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    df = labelled.filter(F.col(label).isNotNull()).withColumn("_h", h).withColumn(
        "_b", F.pmod(F.col("_h"), F.lit(buckets))
    )
    per_bucket = df.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_bucket.withColumn(
        "_off",
        F.sum("_n").over(Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
    ).select(label, "_b", F.coalesce(F.col("_off"), F.lit(0)).alias("_off"))
    per_label = {r[0]: r[1] for r in per_bucket.groupBy(label).agg(F.sum("_n")).collect()}
    quota = _quotas(per_label, fraction)
    quota_col = F.create_map(*[x for k, q in quota.items() for x in (F.lit(k), F.lit(q))])
    rank = F.row_number().over(Window.partitionBy(label, "_b").orderBy("_h", *cols))
    ranked = df.join(offsets, [label, "_b"]).withColumn("_rank", F.col("_off") + rank)
    split = F.when(F.col("_rank") <= quota_col[F.col(label)], F.lit("test")).otherwise(F.lit("train"))
    return ranked.withColumn("split", split).drop("_h", "_b", "_off", "_rank")


# --- preprocessing -----------------------------------------------------------


def _key(c: str) -> str:
    # Zero-padded text so the indexer's alphabetical order is numeric order.
    return f"lpad(cast(cast({c} as int) as string), 4, '0') AS _{c}_key"


def fit_preprocessing(fit_rows: DataFrame) -> list:
    """Fit the feature stages on ``fit_rows``; returns fitted MLlib transformers.

    Features in order: one 0/1 column per distinct HH of the fit rows
    (ascending; an unseen hour gives all zeros), likewise Season; the
    fourteen street and share columns, mean-imputed, centred and divided by
    the population deviation (1 when it is 0); SHAPE_Leng mean-imputed,
    then ln(1 + x), centred and scaled the same way; IsWeekend with null as
    0, unscaled.
    """
    # The indexer keeps an extra "unknown" index after the fitted levels; the
    # encoder drops that last index, so an unseen value encodes as all zeros.
    keys = SQLTransformer(statement="SELECT *, " + ", ".join(_key(c) for c in CATEGORICAL) + " FROM __THIS__")
    indexer = StringIndexer(
        inputCols=[f"_{c}_key" for c in CATEGORICAL], outputCols=[f"_{c}_idx" for c in CATEGORICAL],
        stringOrderType="alphabetAsc", handleInvalid="keep",
    )
    keyed = keys.transform(fit_rows)
    indexer_model = indexer.fit(keyed)
    encoder_model = OneHotEncoder(
        inputCols=[f"_{c}_idx" for c in CATEGORICAL], outputCols=[f"_{c}_vec" for c in CATEGORICAL],
        dropLast=True,
    ).fit(indexer_model.transform(keyed))

    # One pass: mean, population variance and count of each column's
    # non-null values, and of ln(1 + SHAPE_Leng).
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in SCALED + [LOG_SCALED]:
        aggs += [F.avg(c).alias(f"m_{c}"), F.var_pop(c).alias(f"v_{c}"), F.count(c).alias(f"n_{c}")]
    aggs += [F.avg(F.log1p(LOG_SCALED)).alias("lm"), F.var_pop(F.log1p(LOG_SCALED)).alias("lv")]
    s = fit_rows.agg(*aggs).first().asDict()
    rows = s["_rows"]

    def fill_stats(mean, var, n_known, fill_value):
        """Mean and population deviation after nulls are replaced by ``fill_value``."""
        mean = 0.0 if mean is None else mean
        var = 0.0 if var is None else var
        n_missing = rows - n_known
        if rows == 0:
            return 0.0, 1.0
        m_all = (n_known * mean + n_missing * fill_value) / rows
        v_all = (n_known * (var + (mean - m_all) ** 2) + n_missing * (fill_value - m_all) ** 2) / rows
        sd = math.sqrt(max(v_all, 0.0))
        # A deviation this small against the values is rounding noise of a constant column.
        return m_all, (sd if sd > 1e-9 * max(abs(m_all), 1e-9) else 1.0)

    exprs = []
    for c in SCALED:
        fill = s[f"m_{c}"] if s[f"m_{c}"] is not None else 0.0
        mu, sd = fill_stats(s[f"m_{c}"], s[f"v_{c}"], s[f"n_{c}"], fill)
        exprs.append(f"(coalesce(cast({c} as double), {fill!r}D) - {mu!r}D) / {sd!r}D AS _z_{c}")
    fill = s[f"m_{LOG_SCALED}"] if s[f"m_{LOG_SCALED}"] is not None else 0.0
    mu, sd = fill_stats(s["lm"], s["lv"], s[f"n_{LOG_SCALED}"], math.log1p(fill))
    exprs.append(f"(log1p(coalesce(cast({LOG_SCALED} as double), {fill!r}D)) - {mu!r}D) / {sd!r}D AS _z_{LOG_SCALED}")
    exprs.append(f"coalesce(cast({FLAG} as double), 0D) AS _flag")
    scaler = SQLTransformer(statement="SELECT *, " + ", ".join(exprs) + " FROM __THIS__")
    assembler = VectorAssembler(
        inputCols=[f"_{c}_vec" for c in CATEGORICAL] + [f"_z_{c}" for c in SCALED] + [f"_z_{LOG_SCALED}", "_flag"],
        outputCol=FEATURES, handleInvalid="keep",
    )
    return [keys, indexer_model, encoder_model, scaler, assembler]


def with_label(df: DataFrame, label: str = "level") -> DataFrame:
    idx = F.create_map(*[x for i, lv in enumerate(LEVELS) for x in (F.lit(lv), F.lit(float(i)))])
    return df.withColumn("_label", idx[F.col(label)])


def fit_logistic(features: DataFrame, max_iter: int = MAX_ITER):
    """Multinomial logistic regression minimising the summed cross-entropy plus half the
    squared coefficient norm (C = 1), intercepts unpenalised.

    MLlib minimises the mean loss plus regParam/2 times the squared norm, so
    regParam = 1 / n gives the same minimiser.
    """
    n = features.count()
    lr = LogisticRegression(
        featuresCol=FEATURES, labelCol="_label", predictionCol="_prediction",
        rawPredictionCol="_raw", probabilityCol="_probability",
        family="multinomial", regParam=1.0 / max(n, 1), elasticNetParam=0.0,
        standardization=False, fitIntercept=True, maxIter=max_iter, tol=1e-10,
    )
    return lr.fit(features)


_TREE = {"featuresCol": FEATURES, "labelCol": "_label", "predictionCol": "_prediction",
         "rawPredictionCol": "_raw", "probabilityCol": "_probability", "maxDepth": 10, "seed": SPLIT_SEED}
#: What fits each kind of classifier to a table of features and labels.
CLASSIFIERS = {
    "decision_tree": lambda features: DecisionTreeClassifier(**_TREE).fit(features),
    "logistic_regression": fit_logistic,
    "random_forest": lambda features: RandomForestClassifier(numTrees=50, **_TREE).fit(features),
}


def fit_model(train: DataFrame, label: str = "level", classifier: str = "logistic_regression") -> PipelineModel:
    """Fit preprocessing and a classifier on ``train``; the result predicts ``predicted_level``."""
    stages = fit_preprocessing(train)
    prep = PipelineModel(stages)
    features = with_label(prep.transform(train), label).select(FEATURES, "_label").persist()
    fitted = CLASSIFIERS[classifier](features)
    features.unpersist()
    decode = IndexToString(inputCol="_prediction", outputCol=PREDICTION, labels=LEVELS)
    return PipelineModel(stages + [fitted, decode])


def coefficient_rows(lr_model) -> list[tuple[str, int, float]]:
    """(level, feature_index, coefficient) rows; index -1 is the intercept, centred over levels."""
    mat = lr_model.coefficientMatrix.toArray()
    icpt = list(lr_model.interceptVector.toArray())
    shift = sum(icpt) / len(icpt)
    out = []
    for k, lv in enumerate(LEVELS):
        out.append((lv, -1, float(icpt[k] - shift)))
        out += [(lv, j, float(mat[k][j])) for j in range(mat.shape[1])]
    return out


def predict(model: PipelineModel, inputs: DataFrame) -> DataFrame:
    """Apply a fitted model; adds ``predicted_level`` and keeps the input columns."""
    keep = inputs.columns
    return model.transform(inputs).select(*keep, PREDICTION)


def rate(model: PipelineModel, test: DataFrame, label: str = "level") -> tuple[int, float, float]:
    """Rows, accuracy and mean F1 over the levels among the labels of ``test``."""
    seen = {(r[0], r[1]): r[2] for r in predict(model, test).groupBy(label, PREDICTION).count().collect()}
    n = sum(seen.values())
    right = {k: seen.get((k, k), 0) for k in {k for k, _ in seen}}
    # 2 TP + FP + FN is the number of rows labelled k plus the number predicted as k.
    f1 = [2 * tp / sum(m * ((a == k) + (b == k)) for (a, b), m in seen.items()) for k, tp in right.items()]
    return n, sum(right.values()) / max(n, 1), sum(f1) / max(len(f1), 1)


def feature_array(model_stages: list, rows: DataFrame) -> DataFrame:
    return PipelineModel(model_stages).transform(rows).withColumn("features", vector_to_array(F.col(FEATURES)))
