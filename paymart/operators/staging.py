"""Staging: clean, type, flag and deduplicate landed feed rows.

Cleaning, typing and flagging are a few layered projections over the feed (no
shuffle); the first-wins deduplication on ``record_id`` is one shuffle on that key
with a map-side limit of one row per key. ``stage_feed`` leaves out of it the rows
whose record id occurs once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.functions.parse import (
    parse_clean_month_day_year,
    parse_clean_number,
    parse_number,
    truncate_to_long,
)
from paymart.functions.text import clean
from paymart.operators.ordering import first_per_key, split_repeated
from paymart.sources.columns import DATE, FIELDS, INTEGER, NAMING_A_PRODUCT, SLOTS, TEXT, Field, names_of
from paymart.sources.feed import FEED_ORDER, raw

AMOUNT_COLUMN = "total_amount_of_payment_usdollars"

# Staging columns in stored order, before the load stamp and order columns.
STAGING_COLUMNS = ["record_id", "dq_flags", "raw_payload", *[f.name for f in FIELDS if f.name != "record_id"]]

# Row-level quality flags, in the order they are joined into ``dq_flags``.
FLAG_NAMES = [
    "missing_manufacturer_id",
    "unbuildable_recipient",
    "unparsed_payment_date",
    "negative_amount",
    "product_indicator_without_product",
]


def record_id(feed: DataFrame) -> Column:
    return clean(raw(feed, "record_id"))


def amount(feed: DataFrame) -> Column:
    return parse_number(raw(feed, AMOUNT_COLUMN))


def usable(feed: DataFrame) -> Column:
    """A row can anchor a payment: it has a record id and a parseable amount."""
    return record_id(feed).isNotNull() & amount(feed).isNotNull()


def _names_a_product(field: Field) -> bool:
    return field.name.rpartition("_")[0] in NAMING_A_PRODUCT


def has_product(feed: DataFrame) -> Column:
    """True when some slot names a product: a name, category, type, NDC or PDI.

    A slot holding only the covered indicator is not a product. Never NULL.
    """
    return F.coalesce(*[clean(raw(feed, f.feed)) for f in SLOTS if _names_a_product(f)]).isNotNull()



def stage_rows(
    feed: DataFrame,
    batch: int = 1,
    loaded_at: Column | None = None,
    keep: Sequence[str] = (),
    source_record: str | None = None,
) -> DataFrame:
    """Usable feed rows as staging rows, not yet deduplicated.

    Values are cleaned and typed, ``dq_flags`` and ``raw_payload`` are added, and
    every row is stamped with ``loaded_at`` (default: the current time) and the
    load ``_batch``. The feed's order columns and any ``keep`` columns (cleaned)
    ride along for later first-wins steps. ``source_record`` names a column that already
    holds the whole source row as JSON; without it, the feed's columns make it.

    The work is layered so that every expensive expression runs once per row: each
    mapped column is cleaned once, typed values are parsed from the cleaned
    columns, rows are filtered on the typed columns, and the flags refer to those
    columns. Layering also keeps the optimizer's inferred constraints small on this
    wide projection.
    """
    raw_columns = [c for c in feed.columns if c not in FEED_ORDER]
    whole = F.struct(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in raw_columns])
    cleaned = feed.select(
        *FEED_ORDER,
        (F.col(source_record) if source_record else F.to_json(whole)).alias("_raw_json"),
        *[clean(raw(feed, f.feed)).alias(f"_c_{f.name}") for f in FIELDS],
        *[clean(raw(feed, c)).alias(f"_keep_{c}") for c in keep],
    )
    product_fields = [F.col(f"_c_{f.name}") for f in SLOTS if _names_a_product(f)]
    parsed = cleaned.select(
        *FEED_ORDER,
        "_raw_json",
        *[F.col(f"_keep_{c}") for c in keep],
        *[F.col(f"_c_{c}").alias(f"_s_{c}") for c in names_of(TEXT)],
        parse_clean_number(F.col(f"_c_{AMOUNT_COLUMN}")).alias(f"_s_{AMOUNT_COLUMN}"),
        *[parse_clean_number(F.col(f"_c_{c}")).alias(f"_n_{c}") for c in names_of(INTEGER)],
        *[parse_clean_month_day_year(F.col(f"_c_{c}")).alias(f"_s_{c}") for c in names_of(DATE)],
        F.col("_c_date_of_payment").alias("_payment_date_text"),
        F.coalesce(*product_fields).isNotNull().alias("_has_product"),
    )
    usable_rows = parsed.where(
        F.col("_s_record_id").isNotNull() & F.col(f"_s_{AMOUNT_COLUMN}").isNotNull()
    ).select("*", *[truncate_to_long(F.col(f"_n_{c}")).alias(f"_s_{c}") for c in names_of(INTEGER)])
    rules = [
        F.col("_s_manufacturer_id").isNull(),
        F.col("_s_covered_recipient_profile_id").isNull() & F.col("_s_teaching_hospital_id").isNull(),
        F.col("_payment_date_text").isNotNull() & F.col("_s_date_of_payment").isNull(),
        F.col(f"_s_{AMOUNT_COLUMN}") < 0,
        F.coalesce(F.lower("_s_related_product_indicator") == F.lit("yes"), F.lit(False))
        & ~F.col("_has_product"),
    ]
    tripped = [F.when(rule, F.lit(name)) for name, rule in zip(FLAG_NAMES, rules)]
    flagged = usable_rows.select("*", F.nullif(F.concat_ws(",", *tripped), F.lit("")).alias("_s_dq_flags"))
    payload = F.when(F.col("_s_dq_flags").isNotNull(), F.col("_raw_json"))
    stamp = loaded_at if loaded_at is not None else F.current_timestamp()
    out = [
        payload.alias(name) if name == "raw_payload" else F.col(f"_s_{name}").alias(name)
        for name in STAGING_COLUMNS
    ]
    return flagged.select(
        *out,
        stamp.alias("loaded_at"),
        F.lit(batch).cast("long").alias("_batch"),
        *FEED_ORDER,
        *[F.col(f"_keep_{c}").alias(c) for c in keep],
    )


def staging_dedup(staged: DataFrame, order: Sequence[str]) -> DataFrame:
    """The first staged row of each ``record_id`` in ``order``, taken whole."""
    return first_per_key(staged, ["record_id"], order)


def stage_feed(
    feed: DataFrame,
    batch: int = 1,
    loaded_at: Column | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Staging for one load of a feed: its usable rows, the first of each ``record_id`` in feed order.

    Staged rows are wide. Only those whose record id occurs again are sorted to find the first.
    """
    alone, several = split_repeated(feed, record_id(feed))
    parts = []
    if alone is not None:
        parts.append(stage_rows(alone, batch, loaded_at, keep))
    if several is not None:
        parts.append(staging_dedup(stage_rows(several, batch, loaded_at, keep), FEED_ORDER))
    return reduce(DataFrame.unionByName, parts)


def required_fields(feed: DataFrame) -> DataFrame:
    """The rows a load can use, every one of them, with their record id and amount typed."""
    typed = feed.select(*FEED_ORDER, record_id(feed).alias("record_id"), amount(feed).alias(AMOUNT_COLUMN))
    return typed.where(F.col("record_id").isNotNull() & F.col(AMOUNT_COLUMN).isNotNull())


def load_counts(feed: DataFrame) -> DataFrame:
    """One row: rows read, rows offered (usable), rows skipped and rows inserted.

    ``inserted`` is the number of distinct usable record ids, which is what a
    first-wins load into empty staging keeps.
    """
    ok = usable(feed)
    return feed.select(ok.alias("_ok"), record_id(feed).alias("_rid")).agg(
        F.count("*").alias("rows_read"),
        F.count_if("_ok").alias("offered"),
        F.count_if(~F.col("_ok")).alias("skipped"),
        F.count_distinct(F.when(F.col("_ok"), F.col("_rid"))).alias("inserted"),
    )
