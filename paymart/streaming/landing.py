"""Incremental raw landing with Structured Streaming.

Landed feed files arrive in a folder as Parquet. A streaming query picks up each
new file once, adds the landing partition keys and appends the rows to a raw layer
partitioned by program year and state. The file source records which files it
has processed, and the file sink commits each batch to its own log, both in the
checkpoint folder, so a restart after a failure neither loses nor repeats a file.
``availableNow`` processes everything present and stops, which suits a scheduled
job; a long-running deployment would use a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paymart.plans.landing import PARTITION_COLUMNS, with_landing_keys


def land_new_files(
    spark: SparkSession,
    source_dir: str,
    layer_path: str,
    checkpoint_path: str,
    schema: StructType,
    max_files_per_trigger: int = 1000,
) -> None:
    """Append every not-yet-landed file of ``source_dir`` to the raw layer, then stop."""
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source_dir)
    )
    query = (
        with_landing_keys(stream)
        .writeStream.format("parquet")
        .option("path", layer_path)
        .option("checkpointLocation", checkpoint_path)
        .partitionBy(*PARTITION_COLUMNS)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_landed(spark: SparkSession, layer_path: str, schema: StructType) -> DataFrame:
    """The streamed raw layer as committed by the file sink; keys read as text."""
    return spark.read.schema(schema).parquet(layer_path)
