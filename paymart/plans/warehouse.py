"""A versioned Parquet warehouse: write new versions, publish them, read current ones.

Nothing is overwritten or deleted in place. Every write goes to a new directory
``<root>/<table>/v=<version>/part=<n>-<attempt>``; a table changes only when a row naming
that directory is appended to the small ``<root>/_published`` table. Publishing
several tables is one append, so they change together, and a run that stops
before publishing leaves the current tables untouched. A rerun writes to new
directories from the same inputs and so publishes the same tables.

A part may also replace earlier rows: it names a small table of keys, and rows of earlier
parts that have one of them are left out on reading. A later load of ten records so writes
ten records, whatever the size of the table.

Reading a table back from its files also cuts the lineage of the plan that wrote
it, so later stages start from the stored table instead of recomputing it.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

PUBLISHED_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("version", StringType(), False),
        StructField("part", LongType(), False),
        StructField("folder", StringType(), False),
        StructField("published_at", TimestampType(), False),
        StructField("replaced", StringType(), True),
        StructField("replaced_key", StringType(), True),
    ]
)


def warehouse_root(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``.

    Raises when it is unset: jobs must write where every executor and a restarted
    driver can read, never to a machine-local folder.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir() or context.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError("set spark.checkpoint.dir to a shared folder for warehouse tables")
    return root.rstrip("/")


def read_if_exists(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """A Parquet table, or None if its path does not exist; any other failure is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


class Warehouse:
    """Versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: dict[tuple[str, str, int], str] = {}

    @classmethod
    def for_run(cls, spark: SparkSession, name: str) -> Warehouse:
        """A new warehouse folder for one job run under the session's shared folder."""
        return cls(spark, f"{warehouse_root(spark)}/paymart/{name}-{new_version()}")

    # -- paths -------------------------------------------------------------
    @property
    def published_path(self) -> str:
        return f"{self.root}/_published"

    # -- writing -----------------------------------------------------------
    def write(
        self,
        table: str,
        df: DataFrame,
        version: str,
        part: int = 0,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write ``df`` as a new part of ``table`` and return it read back.

        Every attempt has a directory of its own, so what a stopped one left is never in the way.
        """
        folder = f"{table}/v={version}/part={part}-{uuid.uuid4().hex[:8]}"
        self._written[table, version, part] = folder
        target = f"{self.root}/{folder}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return self.spark.read.schema(df.schema).parquet(target) if not partition_by else (
            self.spark.read.parquet(target)
        )

    def publish(self, tables: Iterable[str], version: str, part: int = 0) -> None:
        """Make what this object wrote as ``part`` of ``version`` current for every table at once."""
        self._publish([(t, version, part, None, None) for t in tables])

    def merge(self, rows: Mapping[str, DataFrame], replaced: DataFrame, only_added: Collection[str] = ()) -> None:
        """Add ``rows`` to current tables in place of the rows whose key is in ``replaced``.

        ``replaced`` has one column, named as the key column of the tables. Only the new rows
        and these keys are written; ``read`` leaves the replaced rows out. Tables in
        ``only_added`` keep all their rows. All tables change together.
        """
        current = {table: self._current(table) for table in rows}
        part = 1 + max(p["part"] for parts in current.values() for p in parts)
        version, key = new_version(), replaced.columns[0]
        self.write("replaced_keys", replaced, version, part)
        keys = self._written["replaced_keys", version, part]
        published = []
        for table, new in rows.items():
            version = current[table][-1]["version"]
            self.write(table, new.to(self.read(table).schema), version, part)
            published.append((table, version, part, *((None, None) if table in only_added else (keys, key))))
        self._publish(published)

    def compact(self, tables: Sequence[str]) -> None:
        """Write current tables whole as a new version, so that reading them has nothing to leave out."""
        version = new_version()
        for table in tables:
            self.write(table, self.read(table), version)
        self.publish(tables, version)

    def _publish(self, parts: Iterable[tuple[str, str, int, str | None, str | None]]) -> None:
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        rows = [(t, v, part, self._written[t, v, part], now, *replaced) for t, v, part, *replaced in parts]
        self.spark.createDataFrame(rows, PUBLISHED_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.published_path
        )

    # -- reading -----------------------------------------------------------
    def _published(self) -> DataFrame | None:
        return read_if_exists(self.spark, self.published_path, PUBLISHED_SCHEMA)

    def _current(self, table: str) -> list[Row]:
        """The published parts of the current version, oldest first (empty if unpublished)."""
        published = self._published()
        if published is None:
            return []
        rows = published.where(F.col("table_name") == table).orderBy("published_at", "part").collect()
        return [r for r in rows if r["version"] == rows[-1]["version"]]

    def current_version(self, table: str) -> tuple[str, int] | None:
        """The current version of ``table`` and its last part."""
        parts = self._current(table)
        return (parts[-1]["version"], parts[-1]["part"]) if parts else None

    def read(self, table: str) -> DataFrame | None:
        """The current version of ``table``, or None if it was never published."""
        parts = self._current(table)
        if not parts:
            return None
        rows = self.spark.read.parquet(*[f"{self.root}/{p['folder']}" for p in parts])
        replacing = [p for p in parts if p["replaced"]]
        if not replacing:
            return rows
        key = replacing[0]["replaced_key"]
        keys = self.spark.read.parquet(*[f"{self.root}/{p['replaced']}" for p in replacing])
        last = keys.select(F.col(key).alias("_key"), _part_read().alias("_at")).groupBy("_key").agg(F.max("_at").alias("_at"))
        gone = (F.col(key) == F.col("_key")) & (F.col("_part") < F.col("_at"))
        return rows.select("*", _part_read().alias("_part")).join(last, gone, "left_anti").drop("_part")


def _part_read() -> Column:
    """The number of the part that a row is read from."""
    return F.regexp_extract("_metadata.file_path", ".*/part=([0-9]+)-", 1).cast("long")


def new_version() -> str:
    """A version id that sorts by creation time and never repeats."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"
