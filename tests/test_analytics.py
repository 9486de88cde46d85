import math
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from paymart.operators import analytics, quality


def payments(spark, amounts):
    return spark.createDataFrame([(float(a),) for a in amounts], "payment_amount double").repartition(3)


def cents(value: Decimal) -> float:
    return float(value.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def brute_force_share(amounts):
    """The definition: sort, take ceil(N / 100) largest, exact decimal sums."""
    n = len(amounts)
    if n == 0:
        return (0, None, None)
    k = math.ceil(n / 100)
    exact = [Decimal(repr(a)) for a in amounts]
    top = sum(sorted(exact, reverse=True)[:k])
    total = sum(exact)
    return (k, cents(top), None if total == 0 else cents(100 * top / total))


@pytest.mark.parametrize("n", [0, 1, 100, 101, 250, 1234])
def test_top_tile_matches_brute_force(spark, n):
    amounts = [round((i * 37 % 101) * 1.25 + 0.01, 2) for i in range(n)]
    r = analytics.payment_concentration(payments(spark, amounts)).first()
    got = (r["payments_in_top_1pct"], r["top_1pct_amount"], r["percent_of_total_amount"])
    assert got == brute_force_share(amounts)


def test_top_tile_with_ties_and_zero_total(spark):
    r = analytics.payment_concentration(payments(spark, [0.0] * 150)).first()
    assert (r["payments_in_top_1pct"], r["top_1pct_amount"], r["percent_of_total_amount"]) == (2, 0.0, None)
    amounts = [5.0] * 300 + [1.0] * 10
    r = analytics.payment_concentration(payments(spark, amounts)).first()
    assert (r["payments_in_top_1pct"], r["top_1pct_amount"]) == (4, 20.0)


@pytest.mark.parametrize("cells", [2, 1 << 15])
def test_top_tile_of_continuous_values(spark, monkeypatch, cells):
    monkeypatch.setattr(analytics, "CELLS", cells)
    # All in one bucket or two: the tile's edge is found by cutting them.
    amounts = [1000 + (i * 7919 % 10007) / 70000 for i in range(3000)] + [1000.01] * 40
    r = analytics.payment_concentration(payments(spark, amounts)).first()
    got = (r["payments_in_top_1pct"], r["top_1pct_amount"], r["percent_of_total_amount"])
    assert got[0] == 31 and got == pytest.approx(brute_force_share(amounts), abs=0.01)


def test_an_amount_of_any_size_ends_no_report_and_blurs_no_cents(spark):
    amounts = [1e33, 3e33, 1.7e308, 1e15, 123456789012345.67, 0.1, 0.2, 0.005, None]
    natures = ["huge", "huge", "most", "large", "large", "small", "small", "small", "none"]
    rows = [(n, a, n, n, str(i)) for i, (n, a) in enumerate(zip(natures, amounts))]
    payment = spark.createDataFrame(
        rows, "nature_of_payment string, payment_amount double, manufacturer_id string, recipient_id string, record_id string"
    )
    got = {r[0]: r[1:] for r in analytics.payment_by_nature(payment).collect()}
    assert got == {
        "most": (1, 1.7e308, 1.7e308), "huge": (2, 4e33, 2e33), "large": (2, 1123456789012345.67, 561728394506172.83),
        "small": (3, 0.31, 0.1), "none": (1, None, None),
    }
    names = spark.createDataFrame([(n, "x") for n in set(natures)], "manufacturer_id string, manufacturer_name string")
    assert analytics.top_manufacturers(payment.where("payment_amount < 1e34"), names).first()[1:3] == (7, 4e33)
    share = analytics.top_share(payment, "payment_amount").first()
    assert tuple(share) == (1, 1.7e308, 100.0, 100.0)
    products = payment.selectExpr("record_id", "1 product_number", "nature_of_payment product_name", "'Drug' product_type")
    assert analytics.top_products(products, payment).first()["total_associated_amount"] == 1.7e308
    checks = quality.analysis_checks(payment, F.lit(0), F.lit(50.0)).collect()
    assert checks[1]["observed"] == pytest.approx(1.7e308) and all(r["passed"] for r in checks)


def test_bounded_share_is_within_its_error(spark):
    amounts = [((i * 7919) % 10007) / 3.0 + 0.01 for i in range(5000)]
    exact = brute_force_share(amounts)
    r = analytics.payment_concentration(payments(spark, amounts), exact=False).first()
    assert r["payments_in_top_1pct"] == exact[0]
    assert abs(r["top_1pct_amount"] - exact[1]) <= 0.01 * exact[1]
    assert abs(r["percent_of_total_amount"] - exact[2]) <= 0.01 * exact[2]


def test_histogram_counts_add_up_and_edges(spark):
    amounts = [0.0, -3.0, 0.5, 1.0, 10.0, 100.0, 1000.0, 1000.0]
    rows = analytics.amount_histogram(payments(spark, amounts)).orderBy("bin").collect()
    assert len(rows) == 49
    assert sum(r["payment_count"] for r in rows) == 6
    assert rows[0]["lower"] == pytest.approx(0.5) and rows[-1]["upper"] == pytest.approx(1000.0)
    assert rows[-1]["payment_count"] == 2 and rows[0]["payment_count"] == 1


def test_histogram_equal_amounts_and_no_positive(spark):
    rows = analytics.amount_histogram(payments(spark, [7.0, 7.0, 7.0])).orderBy("bin").collect()
    assert rows[0]["payment_count"] == 3 and sum(r["payment_count"] for r in rows) == 3
    assert all(r["lower"] == 7.0 and r["upper"] == 7.0 for r in rows)
    assert analytics.amount_histogram(payments(spark, [0.0, -1.0])).count() == 0


def test_top_products_counts_payment_once_but_amount_per_slot(spark):
    product = spark.createDataFrame(
        [("p1", 1, "Widget", "Device"), ("p1", 2, "Widget", "Device"), ("p2", 1, "Widget", None)],
        "record_id string, product_number int, product_name string, product_type string",
    )
    payment = spark.createDataFrame([("p1", 10.0), ("p2", 3.0)], "record_id string, payment_amount double")
    rows = {(r["product_name"], r["product_type"]): (r["payment_count"], r["total_associated_amount"])
            for r in analytics.top_products(product, payment).collect()}
    assert rows == {("Widget", "Device"): (1, 20.0), ("Widget", None): (1, 3.0)}


def test_ranked_totals_round_half_away_and_merge_names(spark):
    payment = spark.createDataFrame(
        [("a", 0.125), ("b", 0.0), ("c", 1.0)], "manufacturer_id string, payment_amount double"
    )
    manufacturer = spark.createDataFrame(
        [("a", "Same"), ("b", "Same"), ("c", "Other")], "manufacturer_id string, manufacturer_name string"
    )
    rows = analytics.top_manufacturers(payment, manufacturer).collect()
    assert [(r["manufacturer_name"], r["payment_count"], r["total_payment_amount"], r["avg_payment_amount"])
            for r in rows] == [("Other", 1, 1.0, 1.0), ("Same", 2, 0.13, 0.06)]


def test_specialty_series_reverses_and_cuts(spark):
    top = spark.createDataFrame(
        [("X" * 50, 3, 30.0), ("Y", 2, 20.0), ("X" * 46, 1, 10.0)],
        "primary_specialty string, payment_count long, total_payment_amount double",
    )
    rows = analytics.specialty_series(top).orderBy("position").collect()
    assert [(r["position"], r["label"], r["total_payment_amount"]) for r in rows] == [
        (1, "X" * 45, 10.0), (2, "Y", 20.0), (3, "X" * 45, 30.0)
    ]
