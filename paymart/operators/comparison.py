"""Comparisons of two loads: declared against actual changes, and one program year against another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.operators.staging import AMOUNT_COLUMN, STAGING_COLUMNS

# What a re-send changes without changing the payment.
NOT_COMPARED = ["record_id", "change_type", "payment_publication_date", "dq_flags", "raw_payload"]


def compared_values(staged: DataFrame) -> Column:
    """A SHA-256 digest of a staged row's compared values: equal digests mean equal values, nulls being equal."""
    # Adding zero turns a negative zero, which equals zero, into zero. The JSON leaves nulls out.
    plain = [(F.col(c) + F.lit(0.0)).alias(c) if kind == "double" else F.col(c) for c, kind in staged.dtypes if c in STAGING_COLUMNS and c not in NOT_COMPARED]
    return F.unhex(F.sha2(F.to_json(F.struct(*plain)), 256))


def change_type_audit(before: DataFrame, after: DataFrame) -> DataFrame:
    """Records of a refresh per declared and actual change, with their amounts before and after.

    Both sides are staged, one row per record id. Staged values are compared, nulls being equal.
    Staged rows are wide, so the two loads are joined by record id with a digest of each row's values.
    """
    old = before.select("record_id", compared_values(before).alias("old"), F.col(AMOUNT_COLUMN).alias("old_amount"))
    new = after.select("record_id", "change_type", compared_values(after).alias("new"), F.col(AMOUNT_COLUMN).alias("new_amount"))
    # Sizes of compressed tables are underestimated: without the hint a whole load may be broadcast.
    both = new.join(old.hint("merge"), "record_id", "left")
    actual = F.when(F.col("old").isNull(), "added").when(F.col("new") == F.col("old"), "unchanged")
    return both.groupBy("change_type", actual.otherwise("changed").alias("actual")).agg(
        F.count("*").alias("record_count"),
        F.sum("old_amount").alias("amount_before"),
        F.sum("new_amount").alias("amount_after"),
    )


def program_year_comparison(payments: DataFrame, earlier: int, later: int) -> DataFrame:
    """Number and value of every payer's payments in two program years; a year without any gives 0."""
    sides = []
    for name, year in (("earlier", earlier), ("later", later)):
        own = F.col("program_year") == year
        total = F.sum(F.when(own, F.col("payment_amount")))
        sides += [F.count_if(own).alias(f"{name}_count"), F.coalesce(total, F.lit(0.0)).alias(f"{name}_amount")]
    return payments.where(F.col("program_year").isin(earlier, later)).groupBy("manufacturer_id").agg(*sides)
