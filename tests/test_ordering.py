import random

from pyspark.sql import functions as F

from paymart.operators.ordering import first_n_per_group, first_per_key, sequence_numbers, split_repeated


def rows(n, seed=7):
    rnd = random.Random(seed)
    return [(rnd.choice("abc"), f"f{rnd.randint(0, 2)}", rnd.randint(0, 500), i) for i in range(n)]


def frame(spark, data):
    return spark.createDataFrame(data, "g string, file string, line long, id long").repartition(5)


def test_sequence_numbers_across_many_blocks(spark):
    data = rows(400)
    out = sequence_numbers(frame(spark, data), ["file", "line", "id"], "seq", block_rows=16)
    got = [r["id"] for r in out.orderBy("seq").collect()]
    expected = [d[3] for d in sorted(data, key=lambda d: (d[1], d[2], d[3]))]
    assert got == expected
    assert sorted(r["seq"] for r in out.collect()) == list(range(1, 401))


def test_first_n_per_group_matches_brute_force(spark):
    data = rows(500, seed=3)
    for n in (0, 1, 7, 60, 1000):
        out = first_n_per_group(frame(spark, data), "g", ["file", "line", "id"], n, block_rows=32)
        got = sorted(r["id"] for r in out.collect())
        expected = []
        for g in "abc":
            members = sorted((d for d in data if d[0] == g), key=lambda d: (d[1], d[2], d[3]))
            expected += [d[3] for d in members[:n]]
        assert got == sorted(expected), n


def test_first_n_per_group_cuts_ties_and_shuffles_no_rows(spark):
    data = [("a", "f", 1, 0), *[("a", "f", 2, i) for i in range(1, 6)], ("b", "f", 2, 6), (None, "f", 1, 7)]
    got = first_n_per_group(frame(spark, data), "g", ["file", "line"], 3).collect()
    assert sorted((r["g"], r["line"]) for r in got) == [("a", 1), ("a", 2), ("a", 2), ("b", 2)]
    whole = first_n_per_group(spark.createDataFrame(data, "g string, file string, line long, id long"), "g", ["file", "line"], 9)
    assert "Exchange" not in whole._jdf.queryExecution().executedPlan().toString()


def test_first_per_key_takes_whole_first_row(spark):
    data = [("k", "f", 3, 1), ("k", "f", 1, 2), ("k", "e", 9, 3), ("j", "f", 5, 4), (None, "f", 1, 5)]
    out = first_per_key(frame(spark, data), ["g"], ["file", "line"]).collect()
    assert sorted((r["g"] or "", r["id"]) for r in out) == [("", 5), ("j", 4), ("k", 3)]


def test_first_per_key_plans_a_map_side_limit(spark):
    df = first_per_key(frame(spark, rows(50)), ["g"], ["file", "line"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_only_rows_with_repeated_keys_need_ranking(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2), ("a", 3), ("c", 4), (None, 5)], "k string, n int")
    alone, several = split_repeated(df, F.col("k"))
    assert sorted(r["n"] for r in alone.collect()) == [2, 4, 5]
    assert sorted(r["n"] for r in several.collect()) == [1, 3]
    assert split_repeated(df.where("n > 1"), F.col("k"))[1] is None
    alone, several = split_repeated(df.unionByName(df), F.col("k"), most_repeated=2)
    assert alone is None and several.count() == 10


def test_one_long_file_is_numbered_by_several_tasks(spark):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # it would join the small partitions of a test
    try:
        rows = spark.range(100_000).select(F.lit("a").alias("file"), F.col("id").alias("line"))
        out = sequence_numbers(rows, ["file", "line"], "seq").withColumn("task", F.spark_partition_id())
        tasks = out.groupBy("task").agg(F.count_if(F.col("seq") == F.col("line") + 1).alias("right")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert len(tasks) > 1 and sum(t["right"] for t in tasks) == 100_000
