import pytest
from pyspark.sql import functions as F

from paymart.operators import quality
from paymart.operators.staging import stage_feed
from tests.feed_rows import feed, to_clinician


def report_dict(df):
    return {r["check_name"]: r for r in df.collect()}


def test_clean_staging_passes_every_check(spark):
    staging = stage_feed(feed(spark, [to_clinician(2, recipient_state="TX"), to_clinician(3, recipient_state="NY")]))
    rep = report_dict(quality.staging_checks(staging, ["tx", "NY"]))
    assert len(rep) == 7
    assert all(r["passed"] for r in rep.values())
    assert rep["staging.flagged rows"]["severity"] == "info"


def test_staging_checks_fail_on_corrupted_rows(spark):
    staging = stage_feed(feed(spark, [
        to_clinician(2, recipient_state="tx", total_amount_of_payment_usdollars="-5.00"),
        to_clinician(3, recipient_state="TX", payer_id=None),
    ]))
    duplicated = staging.unionByName(staging.limit(1))
    rep = report_dict(quality.staging_checks(duplicated, ["TX"]))
    assert rep["staging.record_id unique"]["observed"] == 1.0
    assert not rep["staging.amount present and non-negative"]["passed"]
    assert rep["staging.state in selected"]["observed"] >= 1.0
    assert rep["staging.manufacturer id present"]["severity"] == "warning"
    assert not rep["staging.manufacturer id present"]["passed"]
    first = quality.first_failure(quality.staging_checks(duplicated, ["TX"])).first()
    assert first["check_name"] == "staging.record_id unique"


def test_final_checks_see_orphans_ranges_and_duplicates(spark):
    staging = spark.createDataFrame([("1",), ("2",), ("3",)], "record_id string")
    payment = spark.createDataFrame(
        [("1", "m1", "CR-1", 5.0), ("1", "m9", None, -1.0)],
        "record_id string, manufacturer_id string, recipient_id string, payment_amount double",
    )
    manufacturer = spark.createDataFrame([("m1",)], "manufacturer_id string")
    recipient = spark.createDataFrame([("CR-2",)], "recipient_id string")
    product = spark.createDataFrame([("1", 1), ("1", 1), ("1", 7)], "record_id string, product_number int")
    rep = report_dict(quality.final_checks(staging, payment, manufacturer, recipient, product))
    observed = {k: v["observed"] for k, v in rep.items()}
    assert observed == {
        "final.payment count matches staging": 1.0,
        "final.payment record_id unique": 1.0,
        "final.payment amount valid": 1.0,
        "final.no orphan manufacturer fk": 1.0,
        "final.no orphan recipient fk": 1.0,
        "final.product_number in range": 1.0,
        "final.payment_product unique": 1.0,
    }
    assert not any(r["passed"] for r in rep.values())


def test_analysis_checks_rules(spark):
    payment = spark.createDataFrame([(0.0,)], "payment_amount double")
    rep = report_dict(quality.analysis_checks(payment, F.lit(2), F.lit(None).cast("double")))
    assert rep["analysis.outputs present"]["observed"] == 2.0
    assert not rep["analysis.total positive"]["passed"]
    assert rep["analysis.total positive"]["expected"] == "> 0"
    assert not rep["analysis.concentration in range"]["passed"]


def test_gate_raises_naming_the_first_failed_critical_check():
    rows = [
        {"layer": "staging", "check_name": "a", "severity": "warning", "observed": 3.0, "passed": False},
        {"layer": "staging", "check_name": "staging.amount present and non-negative",
         "severity": "critical", "observed": 1.0, "passed": False},
        {"layer": "staging", "check_name": "c", "severity": "critical", "observed": 1.0, "passed": False},
    ]
    with pytest.raises(ValueError, match="amount"):
        quality.gate(rows)


def test_single_checks(spark):
    df = spark.createDataFrame([("1",), (" ",), (None,), ("1",)], "record_id string")
    from paymart.functions.text import clean
    r = quality.check_count(df, "raw", "raw.record_id not null", clean("record_id").isNull()).first()
    assert (r["observed"], r["passed"], r["severity"]) == (2.0, False, "critical")
    w = quality.check_warning(df, "raw", "w", clean("record_id").isNull()).first()
    assert (w["severity"], w["passed"]) == ("warning", False)
    z = quality.check_zero_rows(df.where("record_id = '1'"), "raw", "z").first()
    assert z["observed"] == 2.0
