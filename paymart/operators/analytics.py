"""Report operators: ranked totals, top-percent concentration and a log histogram.

Totals are exact decimals rounded once (see ``functions.money``). Aggregations run
partially on the map side, so a hot group costs one partial row per task. The
concentration measure never sorts the payments: it finds the boundary of the top
tile from a histogram of amount buckets and refines only the boundary bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paymart.functions.money import (
    MONEY,
    amount_sums,
    join_parts,
    mean_money,
    money_parts,
    percent_of,
    percent_of_unrounded,
    round_money,
    sum_parts,
)
from paymart.functions.text import first_chars

# Resolution of the amount buckets: 2^12 buckets per power of two, so one bucket
# spans a relative width of about 0.017%.
BUCKETS_PER_OCTAVE = 4096
# Keeps bucket ids of positive and negative values apart from zero's bucket 0.
_BUCKET_OFFSET = 1 << 23
# Equal cells that a bucket is cut into.
CELLS = 1 << 15
HISTOGRAM_BINS = 49


def rank_groups(
    totals: DataFrame,
    group_cols: Sequence[str],
    rank_col: str,
    limit: int,
) -> DataFrame:
    """The first ``limit`` groups by ``rank_col`` descending, ties by the group
    columns ascending with NULLs last."""
    ordering = [F.col(rank_col).desc(), *[F.col(c).asc_nulls_last() for c in group_cols]]
    return totals.orderBy(*ordering).limit(limit)


def group_totals(
    sums: DataFrame,
    group_cols: Sequence[str],
    count_name: str = "payment_count",
    total_name: str = "total_payment_amount",
    mean_name: str | None = "avg_payment_amount",
) -> DataFrame:
    """Report columns of exact sums (see ``functions.money``): rows, total and mean per group, in cents."""
    cols = [
        *group_cols,
        F.col("_n").cast("long").alias(count_name),
        round_money(F.col("_total")).alias(total_name),
    ]
    if mean_name:
        cols.append(mean_money(F.col("_total"), F.col("_n")).alias(mean_name))
    return join_parts(sums, group_cols).select(*cols)


def top_manufacturers(payment: DataFrame, manufacturer: DataFrame, limit: int = 10) -> DataFrame:
    """Top payer names by total: ids that share a name merge into one group.

    Payments are reduced to a row per payer id before the join, so only the
    small per-payer aggregate meets the dimension.
    """
    per_id = amount_sums(payment, ["manufacturer_id"], "payment_amount")
    names = manufacturer.select("manufacturer_id", "manufacturer_name")
    totals = group_totals(per_id.join(names, "manufacturer_id"), ["manufacturer_name"])
    return rank_groups(totals, ["manufacturer_name"], "total_payment_amount", limit)


def payment_by_nature(payment: DataFrame, limit: int = 15) -> DataFrame:
    """Top payment natures by total; NULL is a group of its own."""
    totals = group_totals(amount_sums(payment, ["nature_of_payment"], "payment_amount"), ["nature_of_payment"])
    return rank_groups(totals, ["nature_of_payment"], "total_payment_amount", limit)


def top_products(payment_product: DataFrame, payment: DataFrame, limit: int = 10) -> DataFrame:
    """Top named (product, type) pairs of stored model tables by associated payment value."""
    amounts = payment.select("record_id", "payment_amount")
    return top_products_of(payment_product.join(amounts, "record_id"), limit)


def top_products_of(products: DataFrame, limit: int = 10) -> DataFrame:
    """Top named (product, type) pairs of product rows that carry their ``payment_amount``.

    A payment counts once per pair, but its full amount is added once per slot that
    names the pair.
    """
    pair = ["product_name", "product_type"]
    per_payment = (
        products.where(F.col("product_name").isNotNull())
        .groupBy("record_id", *pair)
        .agg(F.count("*").alias("_slots"), F.first("payment_amount").alias("_amount"))
    )
    parts = per_payment.select(*pair, "_slots", F.lit(1).alias("_n"), *money_parts("_amount"))
    sums = sum_parts(parts.withColumn("_part", F.col("_part") * F.col("_slots")), pair)
    totals = group_totals(sums, pair, "payment_count", "total_associated_amount", None)
    return rank_groups(totals, pair, "total_associated_amount", limit)


def top_specialties(payment: DataFrame, recipient: DataFrame, limit: int = 10) -> DataFrame:
    """Top non-NULL primary specialties by total received.

    Payments are reduced to a row per recipient before the join with the
    dimension; payments without a recipient drop out.
    """
    known = payment.where(F.col("recipient_id").isNotNull())
    per_recipient = amount_sums(known, ["recipient_id"], "payment_amount")
    specialties = recipient.where(F.col("primary_specialty").isNotNull()).select(
        "recipient_id", "primary_specialty"
    )
    totals = group_totals(per_recipient.join(specialties, "recipient_id"), ["primary_specialty"], mean_name=None)
    return rank_groups(totals, ["primary_specialty"], "total_payment_amount", limit)


def specialty_series(top: DataFrame, label_chars: int = 45) -> DataFrame:
    """Bar-chart rows of a top-specialties result in drawing order.

    Position 1 is the last (smallest) row; labels are cut to ``label_chars``
    characters and never regrouped. The window spans the handful of result rows.
    """
    rank_order = Window.orderBy(
        F.col("total_payment_amount").desc(), F.col("primary_specialty").asc_nulls_last()
    )
    everything = Window.partitionBy(F.lit(1))
    ranked = top.select(
        "*",
        F.row_number().over(rank_order).alias("_rank"),
        F.count("*").over(everything).alias("_rows"),
    )
    return ranked.select(
        (F.col("_rows") - F.col("_rank") + 1).cast("int").alias("position"),
        first_chars("primary_specialty", label_chars).alias("label"),
        "total_payment_amount",
    )


def _bucket(value: Column) -> Column:
    """A bucket id that never decreases as ``value`` grows; 0 holds zero."""
    magnitude = F.floor(F.log2(F.abs(value)) * BUCKETS_PER_OCTAVE) + F.lit(_BUCKET_OFFSET)
    return (
        F.when(value > 0, magnitude)
        .when(value < 0, -magnitude)
        .otherwise(F.lit(0))
        .cast("long")
    )


def _kth_largest(values: DataFrame, k: int, exact: bool) -> tuple[float, float, int, int]:
    """The range that holds the k-th largest of ``_v``: low, high, its values, and those of them among the k.

    Values are counted by cell, and a running count finds the cell of the k-th largest. The
    first cells are ``_bucket``s. With ``exact`` the cell found is cut into ``CELLS`` equal
    ones, until all its values are equal. Each round reads one row back.
    """
    inside, cell = values, _bucket(F.col("_v"))
    while True:
        counts = inside.groupBy(cell.alias("_cell")).agg(
            F.count("*").alias("_rows"), F.min("_v").alias("_low"), F.max("_v").alias("_high")
        )
        higher = Window.orderBy(F.col("_cell").desc()).rowsBetween(Window.unboundedPreceding, -1)
        placed = counts.withColumn("_above", F.coalesce(F.sum("_rows").over(higher), F.lit(0)))
        found = placed.where((F.col("_above") < k) & (F.col("_above") + F.col("_rows") >= k)).first()
        low, high, k = found["_low"], found["_high"], k - found["_above"]
        if low == high or not exact:
            return low, high, found["_rows"], k
        inside = values.where(F.col("_v").between(low, high))
        # The largest value has a cell of its own, so every round leaves something out.
        cell = F.floor((F.col("_v") / 2 - low / 2) / (high / 2 - low / 2) * CELLS)


def top_share(df: DataFrame, value_col: str, exact: bool = True) -> DataFrame:
    """Count, sum and percent of total of the first of 100 equal-count tiles.

    With N non-NULL values and k = ceil(N / 100), the tile is the k largest values
    (ties at its edge are equal, so the sum is determined). One row:
    ``payments_in_top_1pct``, ``top_1pct_amount`` and ``percent_of_total_amount``,
    both rounded to two places, plus the unrounded percent as ``_percent_exact``.
    No values give (0, NULL, NULL); a zero total gives a NULL percent.

    Nothing sorts the values, however many differ: the edge of the tile is found by counting
    in ever finer cells. ``df`` is read a few times, so pass a stored table. Without
    ``exact``, counting ends after one round, and the values around the edge count with their
    mean, which is within their relative width (about 0.017%) of the exact sum.
    """
    values = df.select(F.col(value_col).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    n_rows = values.count()
    k = -(-n_rows // 100)
    low, high, rows, taken = _kth_largest(values, k, exact) if n_rows else (0.0, 0.0, 1, 0)
    parts = values.select(F.lit(1).alias("_n"), "_v", *money_parts("_v"))
    at_edge = F.when(F.col("_v").between(low, high), F.col("_part"))
    sums = parts.groupBy("_power").agg(
        F.sum("_n").alias("_n"),
        F.sum("_part").alias("_all"),
        F.sum(F.when(F.col("_v") > high, F.col("_part"))).alias("_higher"),
        F.sum(at_edge).alias("_edge"),
    )
    # Equal values have an exact mean.
    edge = (F.col("_edge") / rows).cast(MONEY) * taken
    top = F.when(F.coalesce("_higher", "_edge").isNotNull(), F.coalesce("_higher", F.lit(0)) + F.coalesce(edge, F.lit(0)))
    total = join_parts(sums.select("_n", "_power", F.col("_all").alias("_part")), []).select(F.col("_total").alias("_whole"))
    first = join_parts(sums.select("_n", "_power", top.alias("_part")).where("_part IS NOT NULL"), []).select("_total")
    both = first.join(F.broadcast(total))  # one row each
    return both.select(
        F.lit(k).cast("long").alias("payments_in_top_1pct"),
        round_money(F.col("_total")).alias("top_1pct_amount"),
        percent_of(F.col("_total"), F.col("_whole")).alias("percent_of_total_amount"),
        percent_of_unrounded(F.col("_total"), F.col("_whole")).alias("_percent_exact"),
    )


def payment_concentration(payment: DataFrame, exact: bool = True) -> DataFrame:
    """Top-1% concentration of payment amounts (see ``top_share``)."""
    return top_share(payment, "payment_amount", exact).drop("_percent_exact")


def amount_histogram(payment: DataFrame, amount_col: str = "payment_amount", bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Positive amounts counted in ``bins`` log-spaced bins between min and max.

    Edge i is ``lo * (hi / lo) ** (i / bins)``; bins are half open except the last,
    which also holds ``hi``. Empty bins are returned with count 0. When every
    amount is equal, all fall in bin 1 and every edge is that amount. No positive
    amount gives no rows. The bounds are two scalar subqueries, so every row is
    binned in one pass without a join.
    """
    positive = payment.select(F.col(amount_col).alias("_x")).where(F.col("_x") > 0)
    lo = positive.agg(F.min("_x")).scalar()
    hi = positive.agg(F.max("_x")).scalar()
    span = F.log(hi / lo)
    raw_bin = F.floor(F.log(F.col("_x") / lo) / span * bins).cast("int") + 1
    binned = positive.select(
        F.when(hi > lo, F.least(F.greatest(raw_bin, F.lit(1)), F.lit(bins)))
        .otherwise(F.lit(1))
        .alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count("*").alias("payment_count"))
    spark = payment.sparkSession
    edges = spark.range(1, bins + 1).select(
        F.col("id").cast("int").alias("bin"),
        F.when(hi > lo, lo * F.pow(hi / lo, (F.col("id") - 1) / F.lit(bins))).otherwise(lo).alias("lower"),
        F.when(hi > lo, lo * F.pow(hi / lo, F.col("id") / F.lit(bins))).otherwise(lo).alias("upper"),
    ).where(lo.isNotNull())
    return (
        edges.join(counts, "bin", "left")
        .select(
            "bin",
            "lower",
            "upper",
            F.coalesce(F.col("payment_count"), F.lit(0)).cast("long").alias("payment_count"),
        )
    )
