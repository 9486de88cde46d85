import json
from datetime import date

from paymart.operators.staging import load_counts, stage_feed, stage_rows
from paymart.sources.feed import column_mapping
from tests.feed_rows import AMOUNT, feed, paid, to_clinician


def test_values_are_typed_and_clean(spark):
    record = to_clinician(
        2, total_amount_of_payment_usdollars=" 1.5e2 ", date_of_payment="3/9/2025", number_of_payments_included="4.0",
        payer_name="\tAcme ", recipient_city=" ", name_of_product_5="Gel",
    )
    got = stage_rows(feed(spark, [record])).first().asDict()
    want = {
        AMOUNT: 150.0, "date_of_payment": date(2025, 3, 9), "number_of_payments": 4, "program_year": 2025,
        "manufacturer_name": "Acme", "recipient_city": None, "product_name_5": "Gel", "dq_flags": None, "raw_payload": None,
    }
    assert {c: got[c] for c in want} == want


def test_a_flagged_row_keeps_its_source_record(spark):
    staged = stage_rows(feed(spark, [to_clinician(2, payer_id="  ")])).first()
    assert staged["dq_flags"] == "missing_manufacturer_id"
    payload = json.loads(staged["raw_payload"])
    assert (payload["record_id"], payload["payer_id"], payload["associated_pdi_1"]) == ("2", "  ", "")
    assert not {"source_file", "feed_line"} & set(payload)


def test_all_five_flags_in_order(spark):
    record = paid(2, total_amount_of_payment_usdollars="-1", date_of_payment="soon", related_product_indicator="YES")
    assert stage_rows(feed(spark, [record])).first()["dq_flags"] == (
        "missing_manufacturer_id,unbuildable_recipient,unparsed_payment_date,"
        "negative_amount,product_indicator_without_product"
    )


def test_blank_id_or_amount_drops_the_row(spark):
    rows = [paid(2, record_id=" "), paid(3, total_amount_of_payment_usdollars="n/a"), paid(4, total_amount_of_payment_usdollars="0.00")]
    assert [r["record_id"] for r in stage_rows(feed(spark, rows)).collect()] == ["4"]


def test_first_usable_copy_wins_whole(spark):
    rows = [
        paid(2, record_id="r", total_amount_of_payment_usdollars="", recipient_city="unusable"),
        paid(3, record_id="r", recipient_city="first"),
        paid(4, record_id="r", recipient_city="later", change_type="NEW"),
        paid(4, record_id="r", recipient_city="later", change_type="NEW"),
    ]
    staged = stage_feed(feed(spark, rows).repartition(3)).collect()
    assert [(r["recipient_city"], r["change_type"]) for r in staged] == [("first", None)]


def test_load_counts(spark):
    counts = load_counts(feed(spark, [paid(2), paid(2), paid(3), paid(4, record_id="")])).first()
    assert (counts["rows_read"], counts["offered"], counts["skipped"], counts["inserted"]) == (4, 3, 1, 2)


def test_column_mapping_copies_values_unchanged(spark):
    mapped = column_mapping(feed(spark, [paid(2, payer_name="  Acme  ", indicate_product_type_1="Drug")]))
    assert mapped.select("manufacturer_name", "product_type_1").first()[:] == ("  Acme  ", "Drug")
    assert len(mapped.columns) == 60


def test_absent_mapped_column_reads_as_null(spark):
    assert stage_rows(feed(spark, [paid(2)]).drop("payer_state")).first()["manufacturer_state"] is None
