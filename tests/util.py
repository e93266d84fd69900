"""Helpers shared by the tests: comparable rows and DuckDB over raw tables."""

from __future__ import annotations

import math
from collections import Counter

RAW_TABLES = (
    "footprints", "landmark_buildings", "certified_vendors", "license_records", "food_stores",
    "corporations", "osm_elements", "boundary_features",
)


def normal(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, dict):
        return tuple(sorted((k, normal(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return normal(v.asDict(recursive=True))
    if isinstance(v, (list, tuple)):
        return tuple(normal(x) for x in v)
    return v


def spark_bag(df):
    return df.columns, Counter(tuple(normal(r[c]) for c in df.columns) for r in df.collect())


def duck_bag(sql: str, raw_dir: str):
    import duckdb

    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{raw_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(normal(v) for v in row) for row in cur.fetchall())
