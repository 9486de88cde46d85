"""A later refresh applied to stored payments, and comparisons of two loads."""

from paymart.operators.comparison import change_type_audit, program_year_comparison
from paymart.operators.model import build_model
from paymart.plans.payments import FEED_STAGING_ORDER, MODEL_TABLES, stage_whole_feed
from paymart.plans.refresh import apply_refresh
from paymart.plans.warehouse import Warehouse, new_version
from tests.feed_rows import AMOUNT, feed, to_clinician


def payment(line, record_id, amount, change="NEW", **other):
    return to_clinician(line, record_id=record_id, change_type=change, **{AMOUNT: amount, "name_of_product_1": "Gel"} | other)


def stored_and_refresh(spark):
    before = feed(spark, [payment(n, str(n), "10") for n in range(2, 7)])
    after = feed(spark, [
        payment(2, "2", "25.5", "CHANGED", name_of_product_2="Second"),
        payment(3, "2", "99", "CHANGED"),
        payment(4, "3", "-1", "CHANGED"),
        payment(5, "4", "77", "UNCHANGED"),
        payment(6, "5", "soon", "CHANGED"),
        payment(7, "8", "4", None, payer_id="new payer"),
        payment(8, "6", " 10.0 ", "CHANGED"),
    ])
    return before, after


def test_a_refresh_changes_only_what_it_declares(spark, scratch):
    before, after = stored_and_refresh(spark)
    wh, version = Warehouse(spark, scratch), new_version()
    staged = wh.write("staging", stage_whole_feed(before), version)
    for name, table in build_model(staged, FEED_STAGING_ORDER).tables().items():
        wh.write(name, table, version)
    wh.publish(["staging", *MODEL_TABLES], version)
    apply_refresh(wh, after)
    written = spark.read.parquet(f"{scratch}/payment/v={version}/part=1-*")
    assert sorted(r["record_id"] for r in written.collect()) == ["2", "6", "8"]  # 6 declares a change
    first = {name: sorted(map(str, wh.read(name).collect())) for name in MODEL_TABLES}
    amounts = {r["record_id"]: r["payment_amount"] for r in wh.read("payment").collect()}
    assert amounts == {"2": 25.5, "4": 10.0, "5": 10.0, "6": 10.0, "8": 4.0}
    products = wh.read("payment_product").collect()
    assert sorted(r["record_id"] for r in products) == ["2", "2", "4", "5", "6", "8"]
    assert len({r["payment_product_id"] for r in products}) == 6
    assert wh.read("manufacturer").count() == 2
    apply_refresh(wh, after)
    assert first == {name: sorted(map(str, wh.read(name).collect())) for name in MODEL_TABLES}


def test_declared_changes_are_audited(spark):
    before, after = map(stage_whole_feed, stored_and_refresh(spark))
    got = {tuple(r) for r in change_type_audit(before, after).collect()}
    assert got == {
        ("CHANGED", "changed", 2, 20.0, 24.5), ("CHANGED", "unchanged", 1, 10.0, 10.0),
        ("UNCHANGED", "changed", 1, 10.0, 77.0), (None, "added", 1, None, 4.0),
    }


def test_years_without_payments_are_zero(spark):
    rows = [("a", 2024, 1.5), ("a", 2025, 2.0), ("a", 2025, 3.0), ("b", 2025, 4.0), ("c", 2023, 9.0), ("c", None, 9.0)]
    payments = spark.createDataFrame(rows, "manufacturer_id string, program_year long, payment_amount double")
    got = {tuple(r) for r in program_year_comparison(payments, 2024, 2025).collect()}
    assert got == {("a", 1, 1.5, 2, 5.0), ("b", 0, 0.0, 1, 4.0)}
