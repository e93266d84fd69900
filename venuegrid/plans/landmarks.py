"""Landmark records and the buildings they stand for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuegrid.functions import geometry as G
from venuegrid.operators.overlap import overlapping_pairs
from venuegrid.session import materialize

LEAST_SHARE = 1e-6
"""Smaller shares, as of shapes that only touch, are no overlap, and shares this close are equal."""


def match_landmarks_by_shape(landmarks: DataFrame, footprints: DataFrame) -> DataFrame:
    """Each landmark record with the footprint that covers most of its shape, whatever the building numbers say.

    Of equal shares the lowest ``objectid`` wins. Records without a shape, an area or
    an overlap keep NULLs and a share of 0. Repeated records stay, repeated footprints count once.
    """
    records = landmarks.select("bin", "bbl", "designated_address", "geometry").withColumns(
        {"record": F.monotonically_increasing_id(), "area": G.shoelace_area("geometry")}
    )
    records = materialize(records, purpose="landmark-shapes")
    shapes = footprints.select("objectid", F.col("bin").alias("footprint_bin"), "geometry")
    pairs = overlapping_pairs(records.where("area > 0"), shapes, ["record", "area"], ["objectid", "footprint_bin"])
    pairs = pairs.select("record", "objectid", "footprint_bin", F.least(F.col("shared") / F.col("area"), F.lit(1.0)).alias("overlap_share"))
    pairs = materialize(pairs.where(F.col("overlap_share") >= LEAST_SHARE), purpose="landmark-overlaps")
    most = pairs.groupBy("record").agg(F.max("overlap_share").alias("most"))
    near_most = pairs.join(most, "record").where(F.col("overlap_share") >= F.col("most") - LEAST_SHARE)
    best = near_most.groupBy("record").agg(F.min(F.struct("objectid", "footprint_bin", "overlap_share")).alias("best"))
    return records.join(best, "record", "left").select(
        "bin", "bbl", "designated_address", "best.objectid", "best.footprint_bin",
        F.coalesce("best.overlap_share", F.lit(0.0)).alias("overlap_share"),
    )
