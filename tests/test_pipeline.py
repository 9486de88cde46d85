import pytest
from pyspark.sql import functions as F

from paymart.operators.quality import QualityGateError
from paymart.plans.export import export_csv, export_lines, read_csv_export
from paymart.plans.payments import rebuild_from_staging, run_payments
from paymart.plans.warehouse import Warehouse
from tests.feed_rows import feed, to_clinician


def clean_feed(spark):
    return feed(spark, [
        to_clinician(2, recipient_state="TX"),
        to_clinician(3, recipient_state="NY"),
        to_clinician(4, recipient_state="CA", record_id="1000000003"),
    ])


def test_clean_run_passes_every_gate_and_publishes(spark, scratch):
    wh = Warehouse(spark, scratch)
    result = run_payments(clean_feed(spark), wh, ["TX", "NY"], 10)
    assert result.status == "passed"
    assert [r["layer"] for r in result.checks].count("analysis") == 3
    assert wh.read("payment").count() == 2
    assert wh.read("staging").count() == 2
    assert len(result.report_paths) == 7
    audit = spark.read.parquet(f"{scratch}/run_audit").first()
    assert (audit["rows_read"], audit["rows_matched"], audit["staged"], audit["payments"]) == (3, 2, 2, 2)


def test_negative_amount_stops_at_the_staging_gate(spark, scratch):
    wh = Warehouse(spark, scratch)
    bad = feed(spark, [to_clinician(2, recipient_state="TX", total_amount_of_payment_usdollars="-5.00")])
    with pytest.raises(QualityGateError, match="amount"):
        run_payments(bad, wh, ["TX"], 10)
    assert wh.read("payment") is None
    audit = spark.read.parquet(f"{scratch}/run_audit").first()
    assert audit["run_status"] == "staging.amount present and non-negative"
    assert audit["payments"] is None


def test_rerun_and_refresh_leave_only_the_new_slice(spark, scratch):
    wh = Warehouse(spark, scratch)
    run_payments(clean_feed(spark), wh, ["TX", "NY"], 10)
    first = sorted(r["record_id"] for r in wh.read("payment").collect())
    run_payments(clean_feed(spark), wh, ["TX", "NY"], 10)
    assert sorted(r["record_id"] for r in wh.read("payment").collect()) == first
    run_payments(clean_feed(spark), wh, ["CA"], 10)
    assert [r["record_id"] for r in wh.read("staging").collect()] == ["1000000003"]


def test_rebuild_refuses_empty_staging(spark, scratch):
    wh = Warehouse(spark, scratch)
    empty = spark.createDataFrame([], "record_id string")
    with pytest.raises(ValueError, match="empty"):
        rebuild_from_staging(empty, wh)


def test_rebuild_from_stored_staging(spark, scratch):
    wh = Warehouse(spark, scratch)
    run_payments(clean_feed(spark), wh, ["TX", "NY"], 10)
    staged = wh.read("staging").withColumn("_ord", F.col("feed_line"))
    result = rebuild_from_staging(staged, Warehouse(spark, f"{scratch}/rebuild"))
    assert result.status == "passed"
    assert result.counts["payments"] == 2


def test_export_writes_plain_money_and_reads_back(spark, scratch):
    df = spark.createDataFrame(
        [("Consulting, \"big\"", 1, 11248775.07, 5000.0), (None, 2, 5000.0, 2500.0)],
        "nature_of_payment string, payment_count long, total_payment_amount double, avg_payment_amount double",
    )
    path = f"{scratch}/export"
    export_csv(df, path, ["total_payment_amount", "avg_payment_amount"], [("total_payment_amount", True)])
    lines = [r["line_text"] for r in export_lines(spark, path).orderBy("line_number").collect()]
    assert lines == [
        "nature_of_payment,payment_count,total_payment_amount,avg_payment_amount",
        '"Consulting, ""big""",1,11248775.07,5000.00',
        ",2,5000.00,2500.00",
    ]
    back = read_csv_export(spark, path).collect()
    assert back[0]["nature_of_payment"] == 'Consulting, "big"'
