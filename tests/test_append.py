from paymart.plans.payments import append_staging
from paymart.plans.warehouse import Warehouse
from tests.feed_rows import feed, paid


def test_append_is_idempotent_and_existing_rows_win(spark, scratch):
    wh = Warehouse(spark, scratch)
    first = feed(spark, [paid(2, recipient_city="Kept"), paid(3)])
    counts = append_staging(wh, first)
    assert (counts["offered"], counts["inserted"], counts["ignored"]) == (2, 2, 0)
    assert append_staging(wh, first)["inserted"] == 0
    counts = append_staging(wh, feed(spark, [paid(2, "b.csv", recipient_city="Changed"), paid(4, "b.csv")]))
    assert (counts["inserted"], counts["ignored"]) == (1, 1)
    staged = {r["record_id"]: (r["recipient_city"], r["_batch"]) for r in wh.read("staging").collect()}
    assert staged == {"2": ("Kept", 1), "3": (None, 1), "4": (None, 2)}
