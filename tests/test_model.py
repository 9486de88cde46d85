from paymart.operators.model import build_model, manufacturer_key, recipient_key
from paymart.operators.staging import stage_feed
from paymart.plans.payments import FEED_STAGING_ORDER
from tests.feed_rows import feed, paid, to_clinician


def model_of(spark, rows):
    return build_model(stage_feed(feed(spark, rows)), FEED_STAGING_ORDER)


def test_hospitals_and_clinicians_are_recipients_of_their_own_kind(spark):
    rows = [
        to_clinician(2, teaching_hospital_id="7", covered_recipient_first_name="Ada", covered_recipient_last_name="Bly"),
        to_clinician(3, covered_recipient_profile_id="8", covered_recipient_last_name="Cox"),
        to_clinician(4, covered_recipient_profile_id="9"),
        paid(5, teaching_hospital_id="7", teaching_hospital_name="City Ward", teaching_hospital_ccn="001"),
    ]
    found = model_of(spark, rows).recipient.collect()
    assert {r["recipient_id"]: (r["recipient_name"], r["teaching_hospital_ccn"]) for r in found} == {
        "CR-7": ("Ada Bly", None), "CR-8": ("Cox", None), "CR-9": (None, None), "TH-7": ("City Ward", "001")
    }


def test_payers_without_an_id_are_told_apart_by_name(spark):
    payers = model_of(spark, [paid(2, payer_name="Café  Labs"), paid(3), to_clinician(4)]).manufacturer.collect()
    assert {r["manufacturer_id"]: r["manufacturer_name"] for r in payers} == {
        "MISSING-CAFé__LABS": "Café  Labs", "MISSING-MANUFACTURER": "MISSING-MANUFACTURER", "m1": "m1"
    }


def test_constraints_split_rows(spark):
    years = ["2012", "2013", "2030", "2031", None]
    rows = [to_clinician(i, program_year=year, name_of_product_1="Gel") for i, year in enumerate(years)]
    rows += [to_clinician(5, number_of_payments_included="-1"), to_clinician(6, total_amount_of_payment_usdollars="-5")]
    m = model_of(spark, rows)
    rejected = {r["record_id"]: (r["amount_invalid"], r["count_invalid"], r["year_invalid"]) for r in m.payment_rejected.collect()}
    assert rejected == {
        "0": (False, False, True), "3": (False, False, True), "5": (False, True, False), "6": (True, False, False)
    }
    assert {r["record_id"] for r in m.payment.collect()} == {"1", "2", "4"}
    assert m.payment_product.count() == 3


def test_slots_keep_their_gaps(spark):
    record = paid(2, covered_or_noncovered_indicator_1="Covered", name_of_product_2="Gel", associated_ndc_5="0-1")
    assert sorted(r["product_number"] for r in model_of(spark, [record]).payment_product.collect()) == [2, 5]


def test_product_ids_slot_by_slot_in_staging_order(spark):
    # Files come in name order, then lines; the second slot follows after all first ones.
    rows = [
        paid(9, "b.csv", name_of_product_1="x"), paid(3, "b.csv", name_of_product_1="x", name_of_product_2="y"),
        paid(8, "a.csv", name_of_product_2="y"), paid(5, "a.csv", name_of_product_1="x"),
    ]
    products = model_of(spark, rows).payment_product.orderBy("payment_product_id").collect()
    assert [tuple(r[c] for c in ("payment_product_id", "record_id", "product_number")) for r in products] == [
        (1, "5", 1), (2, "3", 1), (3, "9", 1), (4, "8", 2), (5, "3", 2)
    ]


def test_key_expressions_are_null_safe(spark):
    df = spark.createDataFrame(
        [(None, None, None, None)],
        "manufacturer_id string, manufacturer_name string, covered_recipient_profile_id string, teaching_hospital_id string",
    )
    r = df.select(manufacturer_key().alias("m"), recipient_key().alias("r")).first()
    assert r["m"] == "MISSING-MANUFACTURER" and r["r"] is None
