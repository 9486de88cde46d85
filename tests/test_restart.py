"""Loads that stop between write and publish, and what a later run makes of them."""

import pytest

from paymart.plans import landing
from paymart.plans.payments import append_staging
from paymart.plans.warehouse import Warehouse, read_if_exists
from tests.feed_rows import feed, paid


def test_append_after_a_stop_before_publishing(spark, scratch, monkeypatch):
    wh = Warehouse(spark, scratch)
    append_staging(wh, feed(spark, [paid(2)]))
    later = feed(spark, [paid(3)])
    with monkeypatch.context() as stopped:
        stopped.setattr(Warehouse, "publish", lambda *a, **k: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            append_staging(wh, later)
    assert wh.read("staging").count() == 1
    assert append_staging(Warehouse(spark, scratch), later)["inserted"] == 1
    assert {r["record_id"] for r in wh.read("staging").collect()} == {"2", "3"}


def test_landing_after_a_partial_write_keeps_every_row(spark, scratch):
    rows = feed(spark, [paid(2), paid(3)])
    # A stopped landing: one of the file's two rows was written, nothing was recorded.
    landing.with_landing_keys(rows.limit(1)).write.partitionBy(*landing.PARTITION_COLUMNS).parquet(
        f"{scratch}/raw/landing=stopped"
    )
    assert landing.land_raw(rows, f"{scratch}/raw") == 2
    assert landing.land_raw(rows, f"{scratch}/raw") == 0
    assert landing.read_layer(spark, f"{scratch}/raw", landing.layer_schema(rows)).count() == 2


def test_a_storage_error_is_not_an_empty_table(spark, scratch):
    schema = spark.range(1).schema
    assert read_if_exists(spark, f"{scratch}/absent", schema) is None
    with pytest.raises(Exception, match="(?i)nosuchstore|filesystem"):
        read_if_exists(spark, "nosuchstore://host/table", schema)
