"""Small helpers the corpus operators share: stored intermediate tables and column names."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.plans.warehouse import new_version, warehouse_root


def stored(df: DataFrame, name: str, compression: str = "zstd") -> DataFrame:
    """Write ``df`` to a new folder under the session's shared folder and read it back.

    The table cuts the plan's lineage: when an executor is lost, later stages read the
    files again instead of recomputing what made them, and a step with task-dependent
    values (partition numbers) is fixed once.
    """
    path = f"{warehouse_root(df.sparkSession)}/corpus/{name}-{new_version()}"
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(columns: Iterable[str], made: Iterable[str]) -> list[str]:
    """The columns of an input that stay beside the columns an operator makes.

    An input column that has the name of a made one gives way to it. Names compare
    without case, as Spark resolves them.
    """
    taken = {name.lower() for name in made}
    return [c for c in columns if c.lower() not in taken]


def unused(columns: Iterable[str], name: str) -> str:
    """``name``, or a longer one if a column has it: for a column that an operator adds for itself."""
    taken = {c.lower() for c in columns}
    while name in taken:
        name = f"{name}_"
    return name


def join_spread(left: DataFrame, right: DataFrame, key: str, spread: Column, lanes: int = 8) -> DataFrame:
    """Left join on ``key`` where one key may hold a large share of ``left``'s rows.

    ``right`` has one row per key and is repeated for every lane; ``spread``, any value that
    differs between rows of a key, deals the left rows to the lanes.
    """
    lane = F.pmod(F.xxhash64(spread), F.lit(lanes)).cast("int")
    copies = right.withColumn("_lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))))
    return left.withColumn("_lane", lane).join(copies, [key, "_lane"], "left").drop("_lane")


def join_counted(left: DataFrame, right: DataFrame, keys: list[str], count: str, spread: Column) -> DataFrame:
    """Left join with one row per key on the right, whose ``count`` tells how many left rows have that key.

    Keys that hold over a thousandth of the counted rows can't be more than a thousand. They
    are broadcast, and their left rows are dealt out by ``spread``, any value that differs
    between rows of a key. So no task gets all rows of one key, however common it is.
    """
    total = right.agg(F.sum(count)).first()[0] or 0
    found = [c for c in right.columns if c not in keys]
    packed = right.select(*keys, (F.col(count) * 1000 > total).alias("_common"), F.struct(*found).alias("_found"))
    common = packed.where("_common").drop("_common").withColumnRenamed("_found", "_at_once")
    rare = packed.where("NOT _common").drop("_common").withColumn("_lane", F.lit(0).cast("bigint"))
    # A lane other than 0 matches nothing: these rows have found their key already.
    lane = F.when(F.col("_at_once").isNull(), F.lit(0)).otherwise(1 + F.pmod(F.xxhash64(spread), F.lit(1 << 16)))
    joined = left.join(F.broadcast(common), keys, "left").withColumn("_lane", lane.cast("bigint"))
    joined = joined.join(rare, [*keys, "_lane"], "left")
    row = F.coalesce("_at_once", "_found")
    return joined.select(*left.columns, *[row.getField(c).alias(c) for c in found])
