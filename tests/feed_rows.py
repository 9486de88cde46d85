"""A builder of small feeds. All values are made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paymart.sources.columns import FIELDS

COLUMNS = [f.feed for f in FIELDS]
AMOUNT = "total_amount_of_payment_usdollars"


def paid(line: int, source_file: str = "a.csv", **fields: str | None) -> dict:
    """A feed record that can be loaded: an id (its line) and an amount, and what the test gives."""
    return {"source_file": source_file, "feed_line": line, "record_id": str(line), AMOUNT: "10"} | fields


def to_clinician(line: int, source_file: str = "a.csv", **fields: str | None) -> dict:
    """A record that also names its payer, recipient and year, so that nothing about it is flagged."""
    known = {"payer_id": "m1", "covered_recipient_profile_id": "7", "program_year": "2025"}
    return paid(line, source_file, **known | fields)


def feed(spark: SparkSession, rows: list[dict]) -> DataFrame:
    unknown = {c for r in rows for c in r} - {*COLUMNS, "source_file", "feed_line"}
    assert not unknown, unknown
    schema = ", ".join(["source_file string", "feed_line long", *[f"{c} string" for c in COLUMNS]])
    return spark.createDataFrame([tuple(r.get(c) for c in ("source_file", "feed_line", *COLUMNS)) for r in rows], schema)
