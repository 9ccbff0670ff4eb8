"""Intake requests validated and routed as forms arrive.

Routing a form depends only on the form, the landed attachments and the tag
types already registered, so each micro-batch is routed on its own and its
decisions are appended once; rejected requests also go to quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.operators import intake
from aerolake.streaming.runner import batch_folder, read_batches, run_until_caught_up

DECISION_SCHEMA = "batch_id bigint, status string, reason string, errors int"


def run(spark: SparkSession, source: str, form_schema, attachments: DataFrame, declared: DataFrame,
        registered: DataFrame, sink: str, checkpoint: str, files_per_batch: int = 1) -> None:
    """Route the form files landed under ``source`` so far."""
    stream = spark.readStream.schema(form_schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)

    def process(batch: DataFrame, batch_id: int) -> None:
        routed = intake.routing(batch, attachments, declared, registered).drop("payload").persist()
        routed.write.mode("overwrite").parquet(batch_folder(sink, "decisions", batch_id))
        routed.filter(F.col("status") == "rejected").write.mode("overwrite") \
            .parquet(batch_folder(sink, "quarantine", batch_id))
        routed.unpersist()

    run_until_caught_up(stream, process, checkpoint)


def read_decisions(spark: SparkSession, sink: str) -> DataFrame:
    return read_batches(spark, sink, "decisions", DECISION_SCHEMA)
