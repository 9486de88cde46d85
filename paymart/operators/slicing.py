"""Slicing a feed by recipient state with an equal quota per state.

A state matches when the raw state, upper-cased but not stripped, is one of the
upper-cased requested states (so ``tx`` matches TX but `` TX`` does not). The
quota is ``max(1, max_records // number of distinct requested states)`` and keeps
the first rows of each state in source order, before any row is cleaned or
deduplicated. Counting kept rows needs no ranking at all: a state keeps
``min(quota, matching rows)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from paymart.operators.ordering import first_n_per_group
from paymart.sources.feed import FEED_ORDER, raw

STATE_COLUMN = "recipient_state"


def wanted_states(states: Sequence[str | None] | None) -> list[str]:
    """Distinct upper-cased requested states in request order; NULL entries dropped."""
    if states is None:
        raise ValueError("no states requested")
    seen: list[str] = []
    for s in states:
        if s is not None and s.upper() not in seen:
            seen.append(s.upper())
    if not seen:
        raise ValueError("no states requested")
    return seen


def per_state_quota(states: Sequence[str | None], max_records: int) -> int:
    """Rows kept per state: the budget split evenly, at least one."""
    if max_records is None or max_records < 0:
        raise ValueError("max_records must be a non-negative integer")
    return max(1, max_records // len(wanted_states(states)))


def state_key(feed: DataFrame) -> Column:
    """The raw recipient state, upper-cased, not stripped."""
    return F.upper(raw(feed, STATE_COLUMN))


def state_filter(feed: DataFrame, states: Sequence[str | None]) -> DataFrame:
    """Rows whose upper-cased raw state is one of the requested states."""
    return feed.where(state_key(feed).isin(wanted_states(states)))


def state_quota(
    feed: DataFrame,
    states: Sequence[str | None],
    max_records: int,
    order: Sequence[str] = FEED_ORDER,
) -> DataFrame:
    """The first ``quota`` matching rows of each requested state, in ``order``."""
    quota = per_state_quota(states, max_records)
    keyed = state_filter(feed, states).withColumn("_state_key", state_key(feed))
    return first_n_per_group(keyed, "_state_key", order, quota).drop("_state_key")


def rows_per_state(feed: DataFrame) -> DataFrame:
    """Rows per upper-cased raw state over the whole feed (one small aggregate)."""
    return feed.groupBy(state_key(feed).alias("state")).agg(F.count("*").alias("_rows"))


def slice_counts(feed: DataFrame, states: Sequence[str | None], max_records: int) -> DataFrame:
    """Per requested state: rows read (the whole feed) and rows the quota keeps."""
    quota = per_state_quota(states, max_records)
    spark = feed.sparkSession
    requested = spark.createDataFrame(
        [(s,) for s in wanted_states(states)], StructType([StructField("state", StringType())])
    )
    counts = rows_per_state(feed)
    rows_read = counts.agg(F.coalesce(F.sum("_rows"), F.lit(0))).scalar()
    return requested.join(counts, "state", "left").select(
        "state",
        rows_read.cast("long").alias("rows_read"),
        F.least(F.coalesce(F.col("_rows"), F.lit(0)), F.lit(quota)).cast("long").alias("rows_matched"),
    )


def slice_request_counts(requests: DataFrame, feed: DataFrame) -> DataFrame:
    """Rows each stored slice request keeps per state; malformed requests rejected.

    NULL state entries are dropped. A request is rejected when it has no state
    left or ``max_records`` is NULL or negative. The requests are joined with one
    aggregate of the feed by state, so the feed is read once for all requests.
    """
    states = F.filter(F.col("states"), lambda s: s.isNotNull())
    upper = F.array_distinct(F.transform(states, lambda s: F.upper(s)))
    prepared = requests.select(
        "request_id",
        "max_records",
        F.coalesce(upper, F.array().cast("array<string>")).alias("_wanted"),
    )
    n_states = F.size("_wanted")
    valid = (n_states > 0) & F.col("max_records").isNotNull() & (F.col("max_records") >= 0)
    prepared = prepared.select(
        "*",
        valid.alias("accepted"),
        F.greatest(F.lit(1), F.floor(F.col("max_records") / n_states)).cast("long").alias("_quota"),
    )
    counts = rows_per_state(feed)
    accepted = (
        prepared.where("accepted")
        .select("request_id", "_quota", F.explode("_wanted").alias("state"))
        .join(counts, "state", "left")
        .select(
            "request_id",
            "state",
            F.least(F.coalesce(F.col("_rows"), F.lit(0)), F.col("_quota")).alias("rows_matched"),
            F.lit(True).alias("accepted"),
        )
    )
    refused = prepared.where(~F.col("accepted")).select(
        "request_id",
        F.lit(None).cast("string").alias("state"),
        F.lit(None).cast("long").alias("rows_matched"),
        F.lit(False).alias("accepted"),
    )
    return accepted.unionByName(refused)
