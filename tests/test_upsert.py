from paymart.operators.model import latest_manufacturers, latest_recipients
from paymart.plans.payments import FEED_STAGING_ORDER, stage_whole_feed
from paymart.plans.warehouse import Warehouse, new_version
from tests.feed_rows import feed, paid, to_clinician


def latest(spark, rows):
    return latest_recipients(stage_whole_feed(feed(spark, rows)), FEED_STAGING_ORDER)


def test_refresh_replaces_whole_rows_and_adds_new_keys(spark, scratch):
    stored = latest(spark, [
        to_clinician(2, recipient_city="Old", covered_recipient_specialty_1="Dentist"),
        to_clinician(3, recipient_city="Later"),
        paid(4, teaching_hospital_id="1", recipient_city="Kept"),
    ])
    refresh = latest(spark, [to_clinician(9, covered_recipient_specialty_1="Surgeon"), to_clinician(5, covered_recipient_profile_id="8")])

    def rows(df):
        return {r["recipient_id"]: (r["recipient_city"], r["primary_specialty"]) for r in df.collect()}

    assert rows(stored) == {"CR-7": ("Later", None), "TH-1": ("Kept", None)}
    wh, version = Warehouse(spark, scratch), new_version()
    wh.write("recipient", stored, version)
    wh.publish(["recipient"], version)
    wh.merge({"recipient": refresh}, refresh.select("recipient_id"))
    expected = {"CR-7": (None, "Surgeon"), "CR-8": (None, None), "TH-1": ("Kept", None)}
    assert rows(wh.read("recipient")) == expected and wh.read("recipient").count() == 3
    wh.merge({"recipient": refresh.where("recipient_id = 'CR-8'")}, refresh.select("recipient_id"))
    del expected["CR-7"]
    assert rows(wh.read("recipient")) == expected
    wh.compact(["recipient"])
    assert rows(wh.read("recipient")) == expected


def test_latest_manufacturer_takes_last_row_whole(spark):
    rows = feed(spark, [to_clinician(2, payer_name="Old", payer_state="MN"), to_clinician(3, payer_name="  New ")])
    payers = latest_manufacturers(stage_whole_feed(rows), FEED_STAGING_ORDER).collect()
    assert [(r["manufacturer_id"], r["manufacturer_name"], r["manufacturer_state"]) for r in payers] == [("m1", "New", None)]
