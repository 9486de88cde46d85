import pytest

from paymart.operators.slicing import (
    per_state_quota,
    slice_counts,
    slice_request_counts,
    state_quota,
)
from tests.feed_rows import feed, paid


def states_feed(spark):
    states = ["TX", "NY", "TX", "CA", "tx", " TX", "NY", "TX"]
    return feed(spark, [paid(i + 2, record_id=str(i), recipient_state=s) for i, s in enumerate(states)])


def test_state_filter_upper_cases_but_does_not_strip(spark):
    kept = state_quota(states_feed(spark), ["tx"], 100).collect()
    assert sorted(r["record_id"] for r in kept) == ["0", "2", "4", "7"]


def test_quota_is_split_evenly_in_file_order(spark):
    f = states_feed(spark)
    kept = state_quota(f, ["TX", "NY"], 5).collect()
    assert sorted(r["record_id"] for r in kept) == ["0", "1", "2", "6"]
    kept = state_quota(f, ["TX", "NY"], 1).collect()
    assert sorted(r["record_id"] for r in kept) == ["0", "1"]


def test_quota_rules():
    assert per_state_quota(["TX", "tx", "NY"], 5) == 2
    assert per_state_quota(["TX"], 0) == 1
    with pytest.raises(ValueError):
        per_state_quota([], 10)
    with pytest.raises(ValueError):
        per_state_quota([None], 10)


def test_slice_counts(spark):
    rows = {r["state"]: (r["rows_read"], r["rows_matched"])
            for r in slice_counts(states_feed(spark), ["TX", "ZZ"], 6).collect()}
    assert rows == {"TX": (8, 3), "ZZ": (8, 0)}


def test_slice_requests_reject_malformed(spark):
    requests = spark.createDataFrame(
        [(1, ["tx", "TX", None], 2), (2, [], 5), (3, None, 5), (4, ["NY"], None), (5, ["NY"], -1), (6, [" TX"], 0)],
        "request_id long, states array<string>, max_records long",
    )
    rows = {(r["request_id"], r["state"]): (r["rows_matched"], r["accepted"])
            for r in slice_request_counts(requests, states_feed(spark)).collect()}
    assert rows == {
        (1, "TX"): (2, True),
        (2, None): (None, False),
        (3, None): (None, False),
        (4, None): (None, False),
        (5, None): (None, False),
        (6, " TX"): (1, True),
    }
