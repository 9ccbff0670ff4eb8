"""Trace files decoded incrementally as they land.

Each micro-batch decodes its files once and appends their points, rejects
and paths. Which copy of a trace counts (the greatest path among files with
the same name and day folder) can change when a later copy lands, so that
rule is applied when the output is read, over every file seen so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.sources import traces
from aerolake.streaming.runner import batch_folder, read_batches, run_until_caught_up

TASK_BYTES = 4 << 20      # of compressed traces that one task decodes and sorts by day

OBSERVATIONS_SCHEMA = ", ".join(f"{n} {t}" for n, t in traces.OBSERVATION_SCHEMA) + ", export_day date, path string"


def _spread(files: DataFrame) -> DataFrame:
    """The files in tasks of bounded size, each with few days: decoded, a trace is many times larger than its file."""
    size = files.agg(F.sum(F.length("content"))).first()[0] or 0
    tasks = max(files.sparkSession.sparkContext.defaultParallelism, -(-size // TASK_BYTES))
    return files.repartitionByRange(tasks, traces.path_day(F.col("path")), "path")


def run(spark: SparkSession, source: str, sink: str, checkpoint: str, files_per_batch: int = 1) -> None:
    """Decode the trace-file tables (path, content) landed under ``source`` so far."""
    stream = (spark.readStream.schema("path string, content binary")
              .option("maxFilesPerTrigger", files_per_batch).parquet(source))

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        files = _spread(batch)
        traces.observations(files, shadow=False, keep_path=True).write.mode("overwrite") \
            .partitionBy("export_day").parquet(batch_folder(sink, "observations", batch_id))
        traces.rejects(files, shadow=False).write.mode("overwrite").parquet(batch_folder(sink, "rejects", batch_id))
        batch.select("path").write.mode("overwrite").parquet(batch_folder(sink, "files", batch_id))
        batch.unpersist()

    run_until_caught_up(stream, process, checkpoint)


def _latest_paths(spark: SparkSession, sink: str) -> DataFrame:
    seen = read_batches(spark, sink, "files", "path string").distinct()
    winners = (seen.groupBy(*[k.alias(f"_k{i}") for i, k in enumerate(traces.same_name_key(F.col("path")))])
               .agg(F.max("path").alias("path")).select("path", F.lit(True).alias("latest")))
    return seen.join(winners, "path", "left").select("path", F.coalesce("latest", F.lit(False)).alias("latest"))


def read_observations(spark: SparkSession, sink: str) -> DataFrame:
    """Points of the files that count among everything seen so far."""
    obs = read_batches(spark, sink, "observations", OBSERVATIONS_SCHEMA)
    keep = _latest_paths(spark, sink).filter("latest").select("path")
    return obs.join(keep, "path", "left_semi").drop("path")


def read_rejects(spark: SparkSession, sink: str) -> DataFrame:
    """Rejected files: decoding reasons first, then copies shadowed by a greater path."""
    decoded = read_batches(spark, sink, "rejects", "path string, reason string")
    shadowed = (_latest_paths(spark, sink).filter(~F.col("latest")).select("path")
                .join(decoded, "path", "left_anti").select("path", F.lit("shadowed").alias("reason")))
    return decoded.unionByName(shadowed)
