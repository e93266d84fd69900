"""Structured Streaming variants of the map-element and license loads.

Both jobs are stateless row transformations, so a streaming run over arriving
files produces exactly the rows of the batch job. They write to a Parquet file
sink whose commit log, together with the checkpoint, gives exactly-once
output: a stopped query restarted on the same checkpoint resumes after the
last committed batch, without losing or repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from venuegrid.functions.tiers import fit_category
from venuegrid.plans import businesses as B
from venuegrid.plans.loads import load_boundary, load_issued_licenses
from venuegrid.plans.osm import load_osm_businesses
from venuegrid.operators.spatial import clip_to_features
from venuegrid.session import new_run_folder
from venuegrid.sources.raw import RawTables


def source_glob(path: str) -> str:
    """A glob matching exactly ``path``: a stream source must be a folder or glob."""
    return f"{path[:-1]}[{path[-1]}]"


def run_to_table(
    stream: DataFrame, table_path: str, checkpoint_path: str, available_now: bool = True
) -> None:
    """Append ``stream`` to the Parquet table at ``table_path`` until caught up."""
    writer = (
        stream.writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    query.awaitTermination()


def map_business_stream(
    spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Located business rows of map elements arriving under ``source``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return load_osm_businesses(reader.parquet(source))


def clipped_license_stream(
    spark: SparkSession, source: str, schema, boundary: DataFrame,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Tiered, boundary-clipped business rows of license records arriving under ``source``.

    The boundary is a static table joined to every micro-batch (broadcast when
    its checked size allows).
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    licenses = load_issued_licenses(reader.parquet(source))
    tiered = B.keep_tiered(B.conform_licenses(licenses).withColumn(
        "fit_category", fit_category("subcategory")
    ))
    return clip_to_features(tiered, boundary).select(*B.BUSINESS_COLUMNS)


def _places(spark: SparkSession, job: str, table_path: str | None, checkpoint_path: str | None) -> tuple[str, str]:
    if bool(table_path) != bool(checkpoint_path):
        raise ValueError("a table resumes only with its own checkpoint: give both paths or neither")
    run = new_run_folder(spark, job)
    return table_path or f"{run}/table", checkpoint_path or f"{run}/checkpoint"


def stream_osm_businesses(
    spark: SparkSession, raw_dir: str, table_path: str | None = None, checkpoint_path: str | None = None
) -> DataFrame:
    """Stream the saved map elements into a map-business table; return the table.

    With the paths of an earlier call, the stream appends to its table and
    resumes where it stopped; without them it starts a new table.
    """
    raw = RawTables(spark, raw_dir)
    source = source_glob(f"{raw_dir.rstrip('/')}/osm_elements.parquet")
    table_path, checkpoint_path = _places(spark, "stream_osm_businesses", table_path, checkpoint_path)
    stream = map_business_stream(spark, source, raw.table("osm_elements").schema)
    run_to_table(stream, table_path, checkpoint_path)
    return spark.read.parquet(table_path)


def stream_clipped_licenses(
    spark: SparkSession, raw_dir: str, table_path: str | None = None, checkpoint_path: str | None = None
) -> DataFrame:
    """Stream license records into tiered, clipped business rows; return the table.

    The paths work as in ``stream_osm_businesses``.
    """
    raw = RawTables(spark, raw_dir)
    source = source_glob(f"{raw_dir.rstrip('/')}/license_records.parquet")
    table_path, checkpoint_path = _places(spark, "stream_clipped_licenses", table_path, checkpoint_path)
    boundary = load_boundary(raw.table("boundary_features"))
    stream = clipped_license_stream(spark, source, raw.table("license_records").schema, boundary)
    run_to_table(stream, table_path, checkpoint_path)
    return spark.read.parquet(table_path)
