"""Stored tables, their counts and replacement, and the one-file export."""

import json
import shutil
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from venuegrid.plans import export, pipeline
from venuegrid.sources.raw import RawTables
from venuegrid.sources.store import TableStore


def test_failed_write_keeps_the_old_table(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "s"))
    with pytest.raises(KeyError):
        store.read("t")
    assert store.replace("t", spark.range(10), counts={"even": "count_if(id % 2 = 0)"}) == {"rows": 10, "even": 5}
    with pytest.raises(Exception, match="made to fail"):
        store.replace("t", spark.range(5).withColumn("id", F.raise_error(F.lit("made to fail")).cast("long")))
    assert store.read("t").count() == 10
    assert store.replace("t", spark.range(0)) == {"rows": 0}
    assert store.read("t").count() == 0


def test_each_table_is_stored_with_its_counts(spark, odd_dir, tmp_path):
    raw, root = RawTables(spark, odd_dir), str(tmp_path / "s")
    store = TableStore(spark, root)
    for name, step in pipeline.STEPS.items():
        found = pipeline.store_table(spark, raw, root, name)
        table = store.read(name)
        assert found["rows"] == table.count() > 0
        assert {k: found[k] for k in step.counts} == table.agg(*[F.expr(e).alias(k) for k, e in step.counts.items()]).head().asDict() if step.counts else True


def test_resumed_rebuild_never_mixes_inputs(spark, odd_dir, tmp_path, monkeypatch):
    folder, root = tmp_path / "raw", str(tmp_path / "s")
    shutil.copytree(odd_dir, folder, copy_function=shutil.copyfile)
    raw, store = RawTables(spark, str(folder)), TableStore(spark, root)

    def stop(raw, stored):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m, pytest.raises(RuntimeError, match="stopped"):
        m.setitem(pipeline.STEPS, "osm_businesses", pipeline.STEPS["osm_businesses"]._replace(build=stop))
        pipeline.rebuild_all_tables(spark, raw, root)
    before = {r.name: r.folder for r in store.log()}
    assert "active_corporations" in before and "osm_businesses" not in before
    # The register changes while the rebuild is stopped.
    changed = raw.table("corporations").limit(7).toPandas()
    target = folder / "corporations.parquet"
    if target.is_dir():
        target = next(target.glob("*.parquet"))
    changed.to_parquet(target)
    counts = {r.table_name: r.row_count for r in pipeline.rebuild_all_tables(spark, raw, root).collect()}
    after = {r.name: r.folder for r in store.log()}
    assert counts["active_corporations"] == 7 and len(counts) == 11
    assert after["building_footprints"] == before["building_footprints"]
    assert after["active_corporations"] != before["active_corporations"]


@pytest.mark.parametrize("count", [0, 1, 300])
def test_array_file_has_the_bytes_of_json_dump(spark, tmp_path, count):
    text = F.concat(F.lit('Café "Ω", \n\\'), F.col("id").cast("string"))
    docs = spark.range(count).repartition(7).select(
        F.when(F.col("id") % 5 > 0, (F.col("id") % 11).cast("string")).alias("bin"), text.alias("name"),
        (F.col("id") / 7).alias("height"), F.array(F.struct(text.alias("a"), F.lit(None).cast("string").alias("b"))).alias("list"),
    )
    rendered, path = export.render_documents(docs), tmp_path / "venues.json"
    size = export.write_single_array(rendered, str(path))
    data = path.read_bytes()
    found = json.loads(data)
    assert size == len(data) and data == json.dumps(found).encode()
    order = lambda d: json.dumps(d, sort_keys=True)
    assert sorted(found, key=order) == sorted((r.asDict(recursive=True) for r in docs.collect()), key=order)
    assert [json.loads(r.json) for r in rendered.orderBy("bin", "digest").collect()] == found
    with pytest.raises(FileExistsError):
        export.write_single_array(rendered, str(path))
    assert path.read_bytes() == data


def test_rendering_long_lists_takes_little_memory():
    entries = [{"name": f"Shop {i}", "phone": None, "street": "Main Street"} for i in range(500)]
    batch = pa.RecordBatch.from_pylist([{"bin": str(i), "list": entries} for i in range(1500)])
    tracemalloc.start()
    count = sum(part.num_rows for part in export._render([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert count == 1500 and peak < batch.nbytes
