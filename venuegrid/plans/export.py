"""All venue documents as one JSON array file.

The file has Python's default JSON formatting: ``", "`` and ``": "`` separators,
non-ASCII as ``\\uXXXX``, explicit ``null`` and Python float rendering. Documents are
rendered and sorted in parallel and written as ordered parts, which are then joined
into the one file piece by piece, so that no task or process ever holds the array.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuegrid.session import materialize, new_run_folder

SEPARATOR = ", "
SLICE_BYTES = 1 << 20
"""Documents rendered at once; as Python objects they take many times this memory."""


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Halve the rows until a slice has at most ``SLICE_BYTES`` or one row."""
    if batch.num_rows < 2 or batch.nbytes <= SLICE_BYTES:
        yield batch
    else:
        half = batch.num_rows // 2
        yield from _slices(batch.slice(0, half))
        yield from _slices(batch.slice(half))


def _render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in _slices(batch):
            text = pa.array([json.dumps(d) for d in part.to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([part.column("bin"), text], names=["bin", "json"])


def render_documents(documents: DataFrame) -> DataFrame:
    """(bin, json, digest) per document, stored once. Sorting by bin and digest puts them in file order."""
    rendered = documents.mapInArrow(_render, "bin string, json string")
    return materialize(rendered.withColumn("digest", F.xxhash64("json")), purpose="export")


def write_single_array(rendered: DataFrame, path: str) -> int:
    """Write the rendered documents as one JSON array file at ``path``; return its size in bytes.

    The file appears when it is complete. An existing file is never replaced: the
    call fails instead.
    """
    spark = rendered.sparkSession
    parts = new_run_folder(spark, "export_parts")
    rendered.orderBy("bin", "digest").select("json").write.option("lineSep", SEPARATOR).text(parts)

    hadoop = spark._jvm.org.apache.hadoop
    settings = spark._jsc.hadoopConfiguration()
    target, source = hadoop.fs.Path(path), hadoop.fs.Path(parts)
    there, here = target.getFileSystem(settings), source.getFileSystem(settings)
    if there.exists(target):
        raise FileExistsError(path)
    # Spark numbers the parts in sort order.
    files = [f for f in here.listStatus(source) if f.getPath().getName().startswith("part-") and f.getLen()]
    files.sort(key=lambda f: int(f.getPath().getName().split("-")[1]))
    unfinished = target.suffix(f".{uuid.uuid4().hex}.part")
    out = there.create(unfinished, False)
    try:
        out.write(b"[")
        for f in files:
            size = f.getLen() - (len(SEPARATOR) if f is files[-1] else 0)
            read = here.open(f.getPath())
            try:
                spark._jvm.org.apache.commons.io.IOUtils.copyLarge(read, out, 0, size)
            finally:
                read.close()
        out.write(b"]")
    finally:
        out.close()
    if not there.rename(unfinished, target):
        raise FileExistsError(path)
    return there.getFileStatus(target).getLen()
