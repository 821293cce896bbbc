"""Score map requests as they arrive.

Requests are read with the streaming file source, de-duplicated by
request_id in the state store (a re-sent request repeats the whole row),
parsed, scored by the saved MLlib pipeline and written by Spark's file
sink, whose commit log makes each micro-batch's output appear exactly once
even when the query is stopped and restarted from its checkpoint.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from kerbside.operators import model as M
from kerbside.operators.requests import parse_request_fields
from kerbside.schemas import REQUESTS


def score_stream(spark: SparkSession, source_dir: str, model: PipelineModel, sink: str, checkpoint: str,
                 glob: str = "*.parquet", max_files_per_trigger: int | None = None,
                 available_now: bool = True):
    """Start the scoring stream; returns the streaming query.

    De-duplication is exact: the state keeps every request_id seen, since a
    re-sent request may arrive at any later time.
    """
    reader = spark.readStream.schema(REQUESTS).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    requests = reader.parquet(source_dir).dropDuplicates(["request_id"])
    parsed = parse_request_fields(requests, keep=("submitted_at",))
    scored = model.transform(parsed).select("request_id", "submitted_at", F.col(M.PREDICTION).alias("level"))
    writer = (scored.writeStream.format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
