"""Append-only raw landing, partitioned by program year and recipient state.

Every feed row is kept unchanged, with two partition columns added:
``program_year_key`` (the cleaned program year text) and ``state_key`` (the cleaned
state, upper-cased); NULL keys get Spark's default partition.

Every landing writes to a folder of its own and, once that write has committed, records
the folder with its source files. Only recorded folders are read, and recorded files are
skipped. So landing the same files again, or rerunning after a stop at any point, neither
adds nor loses rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from paymart.functions.text import clean
from paymart.plans.warehouse import new_version, read_if_exists
from paymart.sources.feed import SOURCE_FILE, raw

PARTITION_COLUMNS = ["program_year_key", "state_key"]
LANDINGS = StructType([StructField("folder", StringType()), StructField(SOURCE_FILE, StringType())])


def with_landing_keys(feed: DataFrame) -> DataFrame:
    """The feed with its two partition columns."""
    return feed.select(
        "*",
        clean(raw(feed, "program_year")).alias("program_year_key"),
        F.upper(clean(raw(feed, "recipient_state"))).alias("state_key"),
    )


def layer_schema(feed: DataFrame) -> StructType:
    keys = [StructField(c, StringType()) for c in PARTITION_COLUMNS]
    return StructType([*feed.schema.fields, *keys])


def _landings(spark: SparkSession, path: str) -> DataFrame | None:
    """The recorded landings: folder and source file, one row for each file."""
    return read_if_exists(spark, f"{path}/_landings", LANDINGS)


def read_layer(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The landed layer with string partition keys, or None before the first landing."""
    landings = _landings(spark, path)
    folders = [r["folder"] for r in landings.select("folder").distinct().collect()] if landings else []
    parts = [spark.read.schema(schema).parquet(f"{path}/{folder}") for folder in sorted(folders)]
    return reduce(DataFrame.unionByName, parts) if parts else None


def land_raw(feed: DataFrame, path: str) -> int:
    """Append the rows of source files not yet in the layer; returns rows appended.

    The rows are counted by an observation during the write. Rows are dealt to tasks by
    their partition before it, large partitions to several, so each task writes few files.
    """
    spark = feed.sparkSession
    files, landings = feed.select(SOURCE_FILE).distinct(), _landings(spark, path)
    if landings is not None:
        files = files.join(landings.select(SOURCE_FILE).distinct(), SOURCE_FILE, "left_anti")
    # The names of landed files are a short list, which also fixes what this landing holds.
    new = [r[SOURCE_FILE] for r in files.collect()]
    if not new:
        return 0
    folder, observation = f"landing={new_version()}", Observation("landing")
    keyed = with_landing_keys(feed.where(F.col(SOURCE_FILE).isin(new))).hint("rebalance", *PARTITION_COLUMNS)
    keyed.observe(observation, F.count(F.lit(1)).alias("rows")).write.partitionBy(*PARTITION_COLUMNS).parquet(
        f"{path}/{folder}"
    )
    record = spark.createDataFrame([(folder, name) for name in new], LANDINGS)
    record.coalesce(1).write.mode("append").parquet(f"{path}/_landings")
    return int(observation.get.get("rows", 0))


def partition_counts(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows per landed partition."""
    layer = read_layer(spark, path, schema)
    if layer is None:
        layer = spark.createDataFrame([], schema)
    return layer.groupBy(*PARTITION_COLUMNS).agg(F.count("*").alias("row_count"))
