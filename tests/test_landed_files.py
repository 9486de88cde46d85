"""Landed CSV files of differing layouts. All records are made up for the tests."""

import json

from paymart.operators.staging import stage_rows
from paymart.sources.publication import SOURCE_RECORD, check_landed_files, feed_records, read_landed_files

PAYER = "Applicable_Manufacturer_Or_Applicable_Gpo_Making_Payment_Id"
FILES = [
    ("a.csv", f'RECORD_ID,{PAYER},Total_Amount_Of_Payment_Usdollars,Recipient_City,Extra\r\n'
              '7,31,"1250.00","Reno, ""North""\nside",x\r\n\r\n8,,5\r\n9,32,soon,Elko,x,surplus\r\n'),
    ("b.csv", "total_amount_of_payment_usdollars,record_id\n-3,10"),
    ("c.csv", "record_id,amount\n11,4"),
    ("d.csv", ""),
]


def test_files_are_read_by_their_own_headers(spark):
    lines = read_landed_files(spark.createDataFrame(FILES, "file_name string, content string"))
    staged = {r["record_id"]: r for r in stage_rows(feed_records(lines), source_record=SOURCE_RECORD).collect()}
    amounts = {k: r["total_amount_of_payment_usdollars"] for k, r in staged.items()}
    assert amounts == {"7": 1250.0, "8": 5.0, "10": -3.0}
    assert staged["7"]["manufacturer_id"] == "31" and staged["7"]["recipient_city"] == 'Reno, "North"\nside'
    assert json.loads(staged["8"]["raw_payload"])["extra"] == ""


def test_unusable_files_are_named(spark):
    lines = read_landed_files(spark.createDataFrame(FILES, "file_name string, content string"))
    got = {r["file_name"]: r for r in check_landed_files(lines).collect()}
    counts = {k: (r["record_count"], r["usable_count"], r["ragged_count"], r["accepted"]) for k, r in got.items()}
    assert counts == {
        "a.csv": (3, 2, 2, True), "b.csv": (1, 1, 0, True), "c.csv": (1, 0, 0, False), "d.csv": (0, 0, 0, False)
    }
    assert [len(got[f]["missing_columns"]) for f in ("a.csv", "b.csv", "c.csv", "d.csv")] == [54, 56, 57, 58]
    assert got["d.csv"]["missing_columns"] == sorted(got["d.csv"]["missing_columns"])
