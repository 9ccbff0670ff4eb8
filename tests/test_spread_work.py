"""Work on landed files is spread over tasks of bounded size, also where one file holds everything."""

from __future__ import annotations

import gzip
import json

import pyarrow as pa

from aerolake.functions import registry as rf
from aerolake.sources import traces
from aerolake.streaming import traces as trace_stream


def trace_file(icao: str, points: int = 2) -> bytes:
    """A trace made up for the test."""
    point = [0, 50.5, 8.5, 1200, 100, 90, 0, 0, None, "adsb", None, None, None, None]
    return gzip.compress(json.dumps({"icao": icao, "timestamp": 1772366400, "trace": [point] * points}).encode())


def test_texts_leave_python_in_bounded_batches():
    files = [trace_file(f"{i:06x}", 20_000) for i in range(10)] + [b"no gzip"]
    batch = pa.RecordBatch.from_pydict({"path": [f"{i}.json" for i in range(len(files))], "content": files})
    found = list(traces.gunzip_texts(iter([batch])))
    sizes = [sum(len(text or "") for text in out.column("text").to_pylist()) for out in found]
    largest = len(gzip.decompress(files[0]))
    assert len(found) > 1 and max(sizes) < traces.TEXT_BYTES + largest
    assert [path for out in found for path in out.column("path").to_pylist()] == batch.column("path").to_pylist()
    assert found[-1].column("reason").to_pylist()[-1] == "not_gzip"


def test_landed_traces_are_decoded_by_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(trace_stream, "TASK_BYTES", 500)
    rows = [(f"2026/03/{1 + i % 2:02d}/trace_{i:06x}.json", trace_file(f"{i:06x}")) for i in range(60)]
    spark.createDataFrame(rows, "path string, content binary").coalesce(1).write.parquet(f"{tmp_path}/landing/a")
    trace_stream.run(spark, f"{tmp_path}/landing/*", f"{tmp_path}/sink", f"{tmp_path}/checkpoint")
    points = trace_stream.read_observations(spark, f"{tmp_path}/sink")
    assert points.count() == 120 and points.select("icao").distinct().count() == 60
    written = list(tmp_path.glob("sink/observations/batch=*/export_day=*/*.parquet"))
    assert len(written) > 6


def test_short_whole_numbers_read_as_all_numbers_do(spark):
    cells = ["0", "000", "007", "10", "1000", "123456789012345678", "000000000000000001", " 12 "]
    # A sign or a fraction of zero takes the general way.
    rows = spark.createDataFrame([(cell, f"+{cell.strip()}", f"{cell.strip()}.0") for cell in cells],
                                 "plain string, signed string, fraction string")
    for row in rows.select(rf.canonical_cells(rows.columns).alias("cells")).collect():
        assert len(set(row["cells"])) == 1
