"""Landed CSV files read in splits. All contents are made up for the tests."""

import random
import re

import pytest

from paymart.sources.feed import csv_records, read_feed_csv

FIELDS = ["", "x", '""', '"a,b"', '"say ""so"""', '"two\nlines"', '"\r\n\n"', '5" pipe', '"shut" late', '"""\n"""', "Zoë", '"\n,\n"', " "]


@pytest.fixture()
def tiny_splits(spark):
    sizes = {"spark.sql.files.maxPartitionBytes": "40", "spark.sql.files.openCostInBytes": "0"}
    before = {key: spark.conf.get(key) for key in sizes}
    for key, value in sizes.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_split_files_give_the_records_of_whole_ones(spark, scratch, tiny_splits, end):
    rng = random.Random(5)
    lines = [",".join(rng.choices(FIELDS, k=rng.choice([3, 3, 3, 2, 4]))) for _ in range(150)]
    path = f"{scratch}/feed.csv"
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(end.join(["Record_ID,B,feed_line", *lines[:70], "", *lines[70:]]))
    whole = spark.read.csv(path, header=True, multiLine=True, escape='"').collect()
    frame = read_feed_csv(spark, path, headers={"b": "city"})
    assert frame.columns == ["source_file", "feed_line", "record_id", "city"]
    got = sorted((r["feed_line"], r["record_id"], r["city"]) for r in frame.collect())
    # The plain reader turns the line breaks within values of such files into \n; here they stay.
    plain = lambda value: value and value.replace("\r\n", "\n")
    assert [(n, plain(a), plain(b)) for n, a, b in got] == [(n, plain(r[0]), plain(r[1])) for n, r in enumerate(whole, 2)]
    assert any(a == "\r\n\n" for _, a, _ in got)


def test_records_are_numbered_without_moving_their_texts(spark, scratch, capsys):
    with open(f"{scratch}/feed.csv", "w", encoding="utf-8") as file:
        file.write('record_id,note\n1,plain\n2,"two\nlines"\n')
    csv_records(spark, f"{scratch}/feed.csv").explain("formatted")
    moved = re.findall(r"\) (?:Exchange|Sort)\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert moved and not [columns for columns in moved if "_text" in columns]
