"""Exact money sums over amounts of any size.

Amounts are stored as doubles, but a floating-point sum over billions of rows depends on the
order of addition and cannot hold whole cents once totals pass about 10^13. A decimal holds
cents exactly, but not an amount of 10^33. So a sum is kept in parts: an amount is a decimal
times a power of ten, and amounts of equal power are added up as ``DECIMAL(38, 6)``.

* Amounts below 10^18, in practice all of them, have the power 0 and are summed as they are.
* Larger ones, such as a mistyped amount, are summed by their own magnitude. They neither end
  a job nor blur the cents of the others.

``money_parts`` splits amounts, ``sum_parts`` adds them up by group, as often as needed, and
``join_parts`` makes one total per group. Totals are rounded once, half away from zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from paymart.functions.text import col_or_lit

MONEY = DecimalType(38, 6)
# Wider scale for means, so that a quotient is rounded only once, at two places.
MEAN_SCALE = DecimalType(38, 12)
# From here on an amount is split into its digits and a power of ten.
LARGE = 1e18
# A double has 17 digits at most: 11 before the point and 6 after it.
LARGE_DIGITS = 10


def money_parts(c: str | Column) -> list[Column]:
    """An amount as ``_part * 10 ** _power``: two columns."""
    value = col_or_lit(c)
    large = F.abs(value) >= LARGE
    digits = F.split(value.cast("string"), "E")  # such as 1.25E33
    power = F.when(large, F.get(digits, F.lit(1)).try_cast("int") - LARGE_DIGITS).otherwise(0)
    mantissa = F.get(digits, F.lit(0)).try_cast(DecimalType(18, 16)) * F.lit(10**LARGE_DIGITS)
    return [
        F.coalesce(power, F.lit(0)).alias("_power"),
        F.when(large, mantissa.cast(MONEY)).otherwise(F.when(~large, value).cast(MONEY)).alias("_part"),
    ]


def sum_parts(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows (``_n``) and exact sums of parts by ``keys`` and power, ready to be summed again."""
    return parts.groupBy(*keys, "_power").agg(F.sum("_n").alias("_n"), F.sum("_part").alias("_part"))


def amount_sums(df: DataFrame, keys: Sequence[str], amount: str | Column) -> DataFrame:
    """Rows and exact sums of an amount column by ``keys`` and power."""
    return sum_parts(df.select(*keys, F.lit(1).alias("_n"), *money_parts(amount)), keys)


def join_parts(sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per group: its rows ``_n`` and its ``_total``, for the functions below.

    A total is NULL if every amount is. A group has one part for each power of ten, so a few
    hundred at most.
    """
    ordinary = F.sum(F.when(F.col("_power") == 0, F.col("_part")))
    large = F.collect_list(F.when(F.col("_power") != 0, F.struct("_power", "_part")))
    value = lambda part: F.concat(part["_part"].cast("string"), F.lit("E"), part["_power"].cast("string")).cast("double")
    joined = sums.groupBy(*keys).agg(F.sum("_n").alias("_n"), ordinary.alias("_exact"), large.alias("_large"))
    # Smallest first, so that the result doesn't depend on the order of rows.
    above = F.aggregate(F.array_sort("_large"), F.lit(0.0), lambda total, part: total + value(part))
    total = F.struct(F.col("_exact").alias("exact"), F.when(F.size("_large") > 0, above).alias("large"))
    return joined.select(*keys, "_n", total.alias("_total"))


def _exact(total: Column) -> Column:
    return F.coalesce(total["exact"], F.lit(0).cast(MONEY))


def _large(total: Column) -> Column:
    return F.coalesce(total["large"], F.lit(0.0))


def _known(total: Column) -> Column:
    return total["exact"].isNotNull() | total["large"].isNotNull()


def round_money(total: Column) -> Column:
    """A total rounded to cents, half away from zero, as a double."""
    cents = F.round(_exact(total), 2).cast("double")
    return F.when(_known(total), cents + _large(total))


def mean_money(total: Column, count: Column) -> Column:
    """Mean of a total over a row count, rounded to cents, as a double."""
    ordinary = F.round(_exact(total).cast(MEAN_SCALE) / count, 2).cast("double")
    return F.when(_known(total), ordinary + _large(total) / count)


def percent_of_unrounded(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` as a double; NULL when ``whole`` is 0 or NULL."""
    ordinary = F.try_divide(part["exact"].cast("double") * 100, whole["exact"].cast("double"))
    value = lambda total: _exact(total).cast("double") + _large(total)
    # Divided first: a hundredfold total might be too large for a double.
    return F.when(whole["large"].isNull(), ordinary).otherwise(F.try_divide(value(part), value(whole)) * 100)


def percent_of(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` rounded to two places; NULL when ``whole`` is 0 or NULL."""
    ordinary = F.round(F.try_divide(part["exact"].cast(MEAN_SCALE) * 100, whole["exact"]), 2).cast("double")
    return F.when(whole["large"].isNull(), ordinary).otherwise(F.round(percent_of_unrounded(part, whole), 2))
