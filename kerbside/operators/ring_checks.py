"""Checks of polygon rings that area and containment tests rely on."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.rings import ring_faults

FAULTS = ["unclosed", "self_intersecting", "misoriented"]


def _check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = batch.column("parts")
        rings = pc.list_flatten(parts)
        points = pc.list_flatten(rings)
        xy = np.column_stack([pc.struct_field(points, c).to_numpy(zero_copy_only=False).astype(float) for c in ("x", "y")])
        ring = pc.list_parent_indices(rings).to_numpy()
        known = ~np.isnan(xy).any(axis=1)
        shape = pc.list_parent_indices(parts).to_numpy()
        unclosed, crossed, misoriented = ring_faults(xy[known], ring[known], shape, len(batch))
        absent = parts.is_null().to_numpy(zero_copy_only=False)
        yield pa.record_batch(
            [batch.column("source"), batch.column("parcel_id"), pa.array(unclosed, mask=absent),
             pa.array(crossed, mask=absent), pa.array(misoriented, mask=absent | crossed)],
            ["source", "parcel_id", *FAULTS])


def ring_checks(parcels: DataFrame) -> DataFrame:
    """Which rows of ``source``, ``parcel_id``, ``geometry`` have open, crossing or wrongly turned rings.

    Crossing includes edges that touch anywhere but at a vertex two rings
    share, and rings without an area; such a geometry has no sense of
    direction, so ``misoriented`` is null.  A null geometry gives three
    nulls, one without rings has no fault, and vertices that lack a
    coordinate are passed over.
    """
    parts = parcels.select("source", "parcel_id", F.col("geometry.parts").alias("parts"))
    return parts.mapInArrow(_check, "source string, parcel_id bigint, " + ", ".join(f"{c} boolean" for c in FAULTS))
