"""Fetch a table from a paged web service in parallel.

The service is asked for its row count once; then one Spark row per page
(``spark.range``) is spread over the cluster and ``mapInPandas`` calls the
fetch function for each page on the executors, so pages download in
parallel and no page passes through the driver.  Paging is by an order key
the service sorts on, so each row lands in exactly one page.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

PAGE_SIZE = 1000


def page_count(total_rows: int, page_size: int = PAGE_SIZE) -> int:
    return math.ceil(total_rows / page_size) if total_rows > 0 else 0


def fetch_pages(spark: SparkSession, total_rows: int, fetch: Callable[[int, int], pd.DataFrame],
                schema: StructType, page_size: int = PAGE_SIZE, parallelism: int | None = None) -> DataFrame:
    """All rows of the service: ``fetch(offset, limit)`` returns one page as a pandas frame.

    ``fetch`` must be picklable (it runs on executors) and return the
    columns of ``schema``; it should retry transient failures itself, and a
    failed task is retried by Spark as usual.
    """
    n_pages = page_count(total_rows, page_size)
    slices = parallelism or max(1, min(n_pages, spark.sparkContext.defaultParallelism * 4))
    pages = spark.range(0, n_pages, 1, numPartitions=slices)
    names = [f.name for f in schema.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for page in batch["id"]:
                frame = fetch(int(page) * page_size, page_size)
                yield frame[names]

    return pages.mapInPandas(run, schema)
