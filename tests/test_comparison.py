"""Comparisons of staged rows. All values are made up for the tests."""

from pyspark.sql import functions as F

from paymart.operators.comparison import compared_values


def test_digests_are_short_and_equal_only_for_equal_values(spark):
    long = "x" * 10_000
    rows = [(0.0, "a", None), (-0.0, "a", None), (0.0, None, "a"), (0.0, "a", "a"), (0.01, "a", None), (0.0, long, None)]
    schema = "total_amount_of_payment_usdollars double, recipient_city string, recipient_state string"
    staged = spark.createDataFrame(rows, schema)
    digests = [bytes(r["digest"]) for r in staged.select(compared_values(staged).alias("digest")).collect()]
    assert digests[0] == digests[1]
    assert len(set(digests)) == 5
    assert {len(d) for d in digests} == {32}
