"""Trace documents packed in self-contained ``.tar.gz`` archives.

Each archive is read whole by one task (archives are not splittable, so
parallelism comes from having many of them) and its members are streamed
out as (path, content) rows, the same shape as a listing of loose trace
files. A member that cannot be read yields a row without content, which the
trace decoder rejects on its own; other members are unaffected. An archive
that breaks off or isn't one yields such a row under its own path.
"""

from __future__ import annotations

import io
import tarfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MEMBER_SCHEMA = "archive string, path string, content binary"
_ARROW_SCHEMA = pa.schema([("archive", pa.string()), ("path", pa.string()), ("content", pa.binary())])


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cols = batch.to_pydict()
        for archive, blob in zip(cols["path"], cols["content"]):
            rows = {"archive": [], "path": [], "content": []}
            try:
                with tarfile.open(fileobj=io.BytesIO(blob), mode="r:gz") as tar:
                    for info in tar:
                        if not info.isfile():
                            continue
                        try:
                            data = tar.extractfile(info).read()
                        except (tarfile.TarError, OSError, EOFError, zlib.error):
                            data = None
                        rows["archive"].append(archive)
                        rows["path"].append(info.name)
                        rows["content"].append(data)
            except (tarfile.TarError, OSError, EOFError, zlib.error):
                rows["archive"].append(archive)
                rows["path"].append(archive)
                rows["content"].append(None)
            yield pa.RecordBatch.from_pydict(rows, schema=_ARROW_SCHEMA)


def scan_trace_archives(spark: SparkSession, location: str, glob: str = "*.tar.gz") -> DataFrame:
    """All members of every archive under ``location`` as (archive, path, content) rows."""
    archives = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
                .option("recursiveFileLookup", "true").load(location).select("path", "content"))
    return archives.mapInArrow(_members, MEMBER_SCHEMA)
