"""A publication with its own headers, exports with outer spaces, and unrounded shares."""

from pathlib import Path

import pytest

from paymart.functions.money import amount_sums, join_parts, percent_of_unrounded
from paymart.operators.analytics import top_products_of
from paymart.plans.export import export_csv, read_csv_export
from paymart.plans.payments import run_payments
from paymart.plans.warehouse import Warehouse
from paymart.sources.feed import read_feed_csv
from pyspark.sql import functions as F

HEADERS = {"Paying_Company_Id": "payer_id", "Paying_Company": "payer_name", "Kind_Of_Payment": "nature_of_payment_or_transfer", "Product_A": "name_of_product_1"}


def test_clean_publication_with_other_headers_passes_all_gates(spark, scratch):
    # Made-up records; the file also has a column named like one the reader adds.
    (Path(scratch) / "year.csv").write_text(
        "Record_ID,Paying_Company_Id,Paying_Company,Kind_Of_Payment,Product_A,Recipient_State,source_file,"
        "Covered_Recipient_Profile_Id,Total_Amount_Of_Payment_USDollars,Date_Of_Payment,Program_Year\n"
        '1,77,"Invented, Inc",Grant,Gel,TX,x,501,10.50,01/31/2025,2025\n'
        "2,77,Invented,Gift,,NY,x,502,20,02/01/2025,2025\n"
    )
    landed = read_feed_csv(spark, f"{scratch}/year.csv", headers=HEADERS)
    assert [r["feed_line"] for r in landed.orderBy("feed_line").collect()] == [2, 3]
    wh = Warehouse(spark, f"{scratch}/wh")
    result = run_payments(landed, wh)
    assert {c["layer"] for c in result.checks} >= {"staging", "final", "analysis"}
    payments = {r["record_id"]: r for r in wh.read("payment").collect()}
    assert payments["1"]["manufacturer_id"] == "77" and payments["2"]["nature_of_payment"] == "Gift"
    assert wh.read("payment_product").first()["product_name"] == "Gel"


def test_export_keeps_outer_spaces(spark, scratch):
    export_csv(spark.createDataFrame([(" a label ",)], "label string"), f"{scratch}/out")
    assert read_csv_export(spark, f"{scratch}/out").first()["label"] == " a label "


def test_share_is_not_rounded(spark):
    one, three = (join_parts(amount_sums(spark.range(n), [], F.lit(1.0)), []).select("_total").scalar() for n in (1, 3))
    share = spark.range(1).select(percent_of_unrounded(one, three)).first()[0]
    assert share == pytest.approx(100 / 3, abs=1e-12)


def test_product_in_two_slots_counts_once_and_adds_twice(spark):
    rows = [("1", "Gel", "Drug", 10.0), ("1", "Gel", "Drug", 10.0), ("2", "Gel", "Drug", 5.0), ("3", None, "Drug", 9.0)]
    frame = spark.createDataFrame(rows, "record_id string, product_name string, product_type string, payment_amount double")
    top = top_products_of(frame).collect()
    assert [(r["payment_count"], r["total_associated_amount"]) for r in top] == [(2, 25.0)]
