"""Readers and writers for the file formats the pipeline meets.

* headered CSV with every field read as text
* GeoJSON feature collections (the travel-time boundary)
* saved map-element responses (``{"elements": [...]}`` JSON documents or JSON Lines)
* venue documents as JSON Lines
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from venuegrid.functions.text import nullify_empty_strings

OSM_ELEMENT_TYPE = StructType(
    [
        StructField("type", StringType()),
        StructField("id", LongType()),
        StructField("lat", DoubleType()),
        StructField("lon", DoubleType()),
        StructField(
            "center",
            StructType([StructField("lat", DoubleType()), StructField("lon", DoubleType())]),
        ),
        StructField("tags", MapType(StringType(), StringType())),
    ]
)


def snake_case(name: str) -> str:
    """'Construction Year' -> 'construction_year', 'BASE_BBL' -> 'base_bbl'."""
    return re.sub(r"[^0-9a-z]+", "_", name.strip().lower()).strip("_")


def read_text_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Headered CSV with every field as text and headers in snake case.

    Quoted fields may hold doubled quotes and line breaks; a malformed record
    fails the read. Empty fields, quoted or not, read as NULL. ``multi_line``
    makes each file one task; turn it off for large files without embedded
    line breaks so that Spark can split them.
    """
    df = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return nullify_empty_strings(df.toDF(*[snake_case(c) for c in df.columns]))


def read_boundary_geojson(spark: SparkSession, path: str) -> DataFrame:
    """GeoJSON FeatureCollection -> (feature_id, label, geom_type, coordinates).

    ``coordinates`` stays JSON text so that Polygon and MultiPolygon features
    share one column; ``feature_id`` is the 1-based position in the collection
    unless the feature carries an ``id``.
    """
    schema = StructType(
        [
            StructField(
                "features",
                ArrayType(
                    StructType(
                        [
                            StructField("id", LongType()),
                            StructField("properties", MapType(StringType(), StringType())),
                            StructField(
                                "geometry",
                                StructType(
                                    [
                                        StructField("type", StringType()),
                                        StructField("coordinates", StringType()),
                                    ]
                                ),
                            ),
                        ]
                    )
                ),
            )
        ]
    )
    doc = spark.read.schema(schema).option("multiLine", True).json(path)
    f = doc.select(F.posexplode("features").alias("pos", "f"))
    return f.select(
        F.coalesce(F.col("f.id"), (F.col("pos") + 1).cast("long")).alias("feature_id"),
        F.col("f.properties").getItem("name").alias("label"),
        F.col("f.geometry.type").alias("geom_type"),
        F.col("f.geometry.coordinates").alias("coordinates"),
    )


def read_osm_elements(spark: SparkSession, path: str, json_lines: bool = False) -> DataFrame:
    """Saved area-query responses -> one row per element.

    With ``json_lines`` each line is one element (splittable, for large
    extracts); otherwise each file is a response whose ``elements`` list is
    exploded, and a response without that list gives no rows.
    """
    if json_lines:
        return spark.read.schema(OSM_ELEMENT_TYPE).json(path)
    schema = StructType([StructField("elements", ArrayType(OSM_ELEMENT_TYPE))])
    doc = spark.read.schema(schema).option("multiLine", True).json(path)
    return doc.select(F.explode("elements").alias("e")).select("e.*")


def read_json_rows(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A JSON array of flat objects (or JSON Lines) read with a fixed schema."""
    return spark.read.schema(schema).option("multiLine", True).json(path)


def write_documents(df: DataFrame, path: str) -> None:
    """Write documents as JSON Lines, keeping NULL fields as explicit nulls."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)
