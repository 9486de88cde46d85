"""Operators that depend on source order, written so that no step needs one task.

Spark rows have no order, so every operator here takes the order as columns
(for a landed feed ``source_file, feed_line``; for stored staging ``_batch, _ord``).

* ``first_per_key`` keeps the whole first row of each key. It is a ``row_number``
  filter, which Spark plans with a map-side ``WindowGroupLimit``: every map task
  keeps one row per key before the shuffle, so a key holding a third of all rows
  costs one row per task, not a third of the data in one task.
* ``sequence_numbers`` numbers rows 1..N in a global order, and
  ``first_n_per_group`` keeps the first n rows of each group. Both cut the order
  into blocks (the order columns with the last one divided by ``block_rows``),
  count rows per block, turn the counts into offsets with a running sum over the
  small block table, and rank rows only within one block; the first n rows are then
  those up to a position, found by a filter. A block holds at most
  ``block_rows`` rows of the order, so no task sees more than that, whatever
  the skew of the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of the order per block. A task sorts whole blocks, so small ones keep its memory small and
# spread a single large file over many tasks; the block table still has few rows.
DEFAULT_BLOCK_ROWS = 1 << 14
# Hashes of repeated keys that are held at once, at eight bytes each.
MOST_REPEATED = 1 << 22


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    descending: bool = False,
) -> DataFrame:
    """The whole first row of each key in ``order`` (last row with ``descending``).

    The winning row is taken as it is: its NULLs are never filled from other rows.
    Rows whose key is NULL form their own group, like any other key value.
    """
    ordering = [c.desc() if descending else c.asc() for c in _cols(order)]
    window = Window.partitionBy(*keys).orderBy(*ordering)
    return df.withColumn("_first_rank", F.row_number().over(window)).where(
        F.col("_first_rank") == 1
    ).drop("_first_rank")


def split_repeated(
    df: DataFrame, key: Column, most_repeated: int = MOST_REPEATED
) -> tuple[DataFrame | None, DataFrame | None]:
    """The rows whose ``key`` no other row has, and the rest: only the rest needs a first-wins step.

    A job over the key alone finds the hashes that occur more than once; then both parts are
    plain filters of ``df``, so wide rows are neither sorted nor shuffled. A part is None if it
    has no rows. With more than ``most_repeated`` such hashes, all rows are in the rest.
    """
    digest = F.xxhash64(key)
    hashes = df.select(digest.alias("_hash")).groupBy("_hash").agg(F.count("*").alias("_rows"))
    found = hashes.where(F.col("_rows") > 1).select("_hash").limit(most_repeated + 1).toArrow()
    if not found.num_rows:
        return df, None
    if found.num_rows > most_repeated:
        return None, df
    repeated = F.broadcast(df.sparkSession.createDataFrame(found))
    return tuple(df.join(repeated, digest == F.col("_hash"), how) for how in ("left_anti", "left_semi"))


def _blocked(
    df: DataFrame, order: Sequence[str], block_rows: int, prefix: str = "_blk"
) -> tuple[DataFrame, list[str]]:
    """Add block columns: the order columns with the last one coarsened."""
    *head, last = order
    block_cols = [f"{prefix}{i}" for i in range(len(order))]
    blocked = df.select(
        "*",
        *[F.col(c).alias(b) for c, b in zip(head, block_cols)],
        F.floor(F.col(last) / F.lit(block_rows)).alias(block_cols[-1]),
    )
    return blocked, block_cols


def sequence_numbers(
    df: DataFrame,
    order: Sequence[str],
    name: str,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Number the rows 1..N without gaps in ascending ``order``.

    The last order column must be numeric. Rows that tie on every order column get
    consecutive numbers in an unspecified order.
    """
    blocked, block_cols = _blocked(df, order, block_rows)
    counts = blocked.groupBy(*block_cols).agg(F.count("*").alias("_blk_rows"))
    # One row per block: the running sum is a single-partition window over the
    # block table, which holds about rows / block_rows rows.
    running = Window.orderBy(*block_cols).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *block_cols,
        F.coalesce(F.sum("_blk_rows").over(running), F.lit(0)).alias("_blk_offset"),
    )
    within = Window.partitionBy(*block_cols).orderBy(*_cols(order))
    return (
        blocked.join(offsets, block_cols)
        .withColumn(name, F.col("_blk_offset") + F.row_number().over(within))
        .drop(*block_cols, "_blk_offset")
    )


def _before(order: Sequence[str], position: Sequence, or_at: bool) -> Column:
    """True for rows before ``position`` in ``order``, or at it with ``or_at``: plain comparisons, so scans can skip files."""
    *rest, last = [(F.col(c), F.lit(value)) for c, value in zip(order, position)]
    found = last[0] <= last[1] if or_at else last[0] < last[1]
    for column, value in reversed(rest):
        found = (column < value) | ((column == value) & found)
    return found


def first_n_per_group(
    df: DataFrame,
    group: str,
    order: Sequence[str],
    n: int,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """The first ``n`` rows of each ``group`` value in ascending ``order``, for few groups.

    Two jobs over the group and order columns find the position of each group's last kept
    row: counts give the block that holds it, and only that block is ranked. The result is
    then a filter on positions, which needs no shuffle and lets a scan skip what comes later.
    The driver holds one position per group. The last order column must be numeric and no
    order column null. Rows without a group are left out; of rows that tie at the last
    position, any may be kept.
    """
    blocked, block_cols = _blocked(df.select(group, *order), order, block_rows)
    counts = blocked.groupBy(group, *block_cols).agg(F.count("*").alias("_rows"))
    running = Window.partitionBy(group).orderBy(*block_cols).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_rows").over(running), F.lit(0)))
    edge = F.max(F.struct(*block_cols, "_before", "_rows")).alias("_edge")
    edges = offsets.where(F.col("_before") < n).groupBy(group).agg(edge).select(group, "_edge.*")
    ordered = Window.partitionBy(group).orderBy(*order)
    cuts = (
        blocked.join(F.broadcast(edges), [group, *block_cols])
        .select(
            group, *order, "_before", "_rows",
            F.row_number().over(ordered).alias("_row"),
            (F.rank().over(ordered) - 1 + F.col("_before")).alias("_earlier"),
            (F.count("*").over(ordered) + F.col("_before")).alias("_with_ties"),
        )
        .where(F.col("_row") == F.least(F.lit(n) - F.col("_before"), F.col("_rows")))
        .collect()
    )
    if not cuts:
        return df.where(F.lit(False))
    places = {cut[group]: [cut[c] for c in order] for cut in cuts}
    split = {cut[group]: n - cut["_earlier"] for cut in cuts if cut["_with_ties"] > n}
    kept = [(F.col(group) == g) & _before(order, place, g not in split) for g, place in places.items()]
    first = df.where(_before(order, max(places.values()), True)).where(reduce(or_, kept))
    for g, copies in split.items():
        at = reduce(and_, [F.col(c) == value for c, value in zip(order, places[g])])
        first = first.unionByName(df.where((F.col(group) == g) & at).limit(copies))
    return first
