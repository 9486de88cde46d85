"""Deal rows to shards with a consistent-hash ring, virtual nodes and bounded loads.

Keys and shards hash to places on a ring; a key belongs to the next virtual node on its
way clockwise. A shard takes no more than its bound, the mean load: keys beyond it go on
clockwise to the next node whose shard has room. So shard sizes differ by one row at most,
and only the overflow moves.

The ring has a fixed number of cells, and a virtual node stands at the start of a cell.
Rows are only counted by cell and ranked within cells; all that is decided centrally is
decided on the table of virtual nodes, whose size depends on parameters alone:

* Each shard keeps the first rows of its arcs up to its bound. What is left of the bound
  is room, spread over the shard's nodes.
* Overflow and room are two sequences along the ring. Counted from the node after which
  the overflow never falls behind the room, the i-th overflowing row gets the i-th free
  place, which lies clockwise from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paymart.llm.tables import stored, without

CELLS = 1 << 14
# Rows of a cell are ranked in so many lanes, so that one repeated key isn't ranked in one task.
LANES = 8


def _before(value: str, window) -> Column:
    """The sum of ``value`` over the rows before this one."""
    return F.coalesce(F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def _nodes(spark, shards: int, virtual_nodes: int) -> DataFrame:
    """Virtual nodes: the ring cell where each stands, and its shard; the first to claim a cell gets it.

    Nodes are numbered shard by shard, so those of a shard stay where they are when others come.
    """
    claims = spark.range(shards * virtual_nodes).select(
        F.floor(F.col("id") / virtual_nodes).cast("int").alias("shard"),
        F.pmod(F.xxhash64(F.lit("node"), "id"), F.lit(CELLS)).alias("node"),
        "id",
    )
    return claims.groupBy("node").agg(F.min_by("shard", "id").alias("shard"))


def _allotment(cells: DataFrame, shards: int, virtual_nodes: int) -> DataFrame:
    """Which ring ranks go to which shard: node, low, high (ranks within the arc), shard, slot of the first."""
    spark = cells.sparkSession
    nodes = _nodes(spark, shards, virtual_nodes)
    ring = cells.groupBy("node").agg(F.sum("n").alias("n"))
    all_rows = Window.partitionBy()
    along = Window.partitionBy("shard").orderBy("node")
    arcs = (
        nodes.join(ring, "node", "left")
        .fillna(0, ["n"])
        .withColumn("total", F.sum("n").over(all_rows))
        .withColumn(
            "bound",
            F.floor(F.col("total") / shards) + (F.col("shard") < F.col("total") % shards).cast("long"),
        )
        .withColumn("earlier", _before("n", along))
        .withColumn("kept", F.greatest(F.lit(0), F.least("n", F.col("bound") - F.col("earlier"))))
        .withColumn("over", F.col("n") - F.col("kept"))
        .withColumn("used", F.least("earlier", "bound"))
        .withColumn("left", F.col("bound") - F.sum("kept").over(Window.partitionBy("shard")))
        .withColumn("index", F.row_number().over(along) - 1)
        .withColumn("own_nodes", F.count("*").over(Window.partitionBy("shard")))
        .withColumn(
            "room",
            F.floor(F.col("left") / F.col("own_nodes"))
            + (F.col("index") < F.col("left") % F.col("own_nodes")).cast("long"),
        )
        .withColumn("taken", F.col("bound") - F.col("left") + _before("room", along))
    )
    # Start after the node where room leads overflow the most.
    ahead = F.sum(F.col("over") - F.col("room")).over(
        Window.orderBy("node").rowsBetween(Window.unboundedPreceding, 0)
    )
    turned = (
        arcs.withColumn("ahead", ahead)
        .withColumn("origin", F.min(F.struct("ahead", "node")).over(all_rows)["node"])
        .withColumn("turn", F.pmod(F.col("node") - F.col("origin") - 1, F.lit(CELLS)))
    )
    ring_order = Window.orderBy("turn")
    turned = turned.select(
        "node", "shard", "kept", "used", "over", "room", "taken",
        _before("over", ring_order).alias("over_from"),
        _before("room", ring_order).alias("room_from"),
    )
    home = turned.where("kept > 0").select(
        "node", F.lit(0).cast("long").alias("low"), F.col("kept").alias("high"), "shard", F.col("used").alias("slot")
    )
    spill = turned.where("over > 0").select("node", "kept", "over", "over_from")
    free = turned.where("room > 0").select("shard", "taken", "room", "room_from")
    start = F.greatest("over_from", "room_from")
    end = F.least(F.col("over_from") + F.col("over"), F.col("room_from") + F.col("room"))
    moved = spill.join(
        F.broadcast(free),
        (F.col("over_from") < F.col("room_from") + F.col("room"))
        & (F.col("room_from") < F.col("over_from") + F.col("over")),
    ).select(
        "node",
        (F.col("kept") + start - F.col("over_from")).alias("low"),
        (F.col("kept") + end - F.col("over_from")).alias("high"),
        "shard",
        (F.col("taken") + start - F.col("room_from")).alias("slot"),
    )
    return home.unionByName(moved)


def assign_shards(df: DataFrame, key: str, shards: int = 40, virtual_nodes: int = 64) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard) to every row.

    Shard sizes differ by one row at most. Null keys share one place on the ring, as do
    rows with equal keys; what exceeds a shard's bound goes on clockwise. Columns named
    shard or slot are replaced. The order and files of the rows don't matter. An empty table gives no rows. Pass slim rows: they are
    written once and shuffled.
    """
    if shards < 1 or virtual_nodes < 8 or shards * virtual_nodes > CELLS // 4:
        raise ValueError(f"8 virtual nodes a shard at least, and {CELLS // 4} in all at most")
    spark = df.sparkSession
    kept = without(df.columns, ["shard", "slot"])
    nodes = _nodes(spark, shards, virtual_nodes)
    # The node of a cell is the last one at or before it; before the first, the ring closes.
    cells = spark.range(CELLS).select(F.col("id").alias("cell")).join(
        nodes.select(F.col("node").alias("cell"), F.col("node")), "cell", "left"
    )
    back = F.last("node", True).over(Window.orderBy("cell"))
    owners = cells.select("cell", F.coalesce(back, F.max("node").over(Window.partitionBy())).alias("node"))
    rows = df.select(
        F.struct(*[F.col(c) for c in kept]).alias("row"),
        F.xxhash64(F.col(key)).alias("place"),
        F.xxhash64(*[F.col(c) for c in kept]).alias("mark"),
    )
    rows = rows.select(
        "row", "place", "mark", F.pmod(F.col("place"), F.lit(CELLS)).alias("cell"),
        F.pmod(F.col("mark"), F.lit(LANES)).cast("int").alias("lane"),
    )
    rows = stored(rows, "ring")
    counts = rows.groupBy("cell", "lane").agg(F.count("*").alias("n")).join(F.broadcast(owners), "cell")
    arc = Window.partitionBy("node").orderBy("cell", "lane")
    blocks = counts.select("cell", "lane", "node", "n", _before("n", arc).alias("offset"))
    pieces = _allotment(blocks, shards, virtual_nodes)
    within = Window.partitionBy("cell", "lane").orderBy("place", "mark")
    ranked = (
        rows.withColumn("rank", F.row_number().over(within) - 1)
        .join(blocks.select("cell", "lane", "node", "offset"), ["cell", "lane"])
        .select("row", "node", (F.col("offset") + F.col("rank")).alias("rank"))
    )
    # At most one piece for each node and two for each border: a bound set by the parameters.
    placed = ranked.join(
        F.broadcast(pieces.withColumnRenamed("node", "piece_node")),
        (F.col("node") == F.col("piece_node")) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")),
    )
    return placed.select(
        *[F.col("row").getField(c).alias(c) for c in kept],
        F.col("shard").cast("int").alias("shard"),
        (F.col("slot") + F.col("rank") - F.col("low")).cast("long").alias("slot"),
    )
