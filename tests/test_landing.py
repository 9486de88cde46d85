from paymart.plans.landing import land_raw, layer_schema, partition_counts, read_layer
from paymart.streaming.landing import land_new_files, read_landed
from tests.feed_rows import feed, paid


def two_files(spark):
    return feed(spark, [
        paid(2, recipient_state=" tx ", program_year="2025"),
        paid(3),
        paid(3),
        paid(2, "b.csv", recipient_state="NY", program_year="2025.0"),
    ])


def test_landing_is_append_only_and_skips_landed_files(spark, scratch):
    f = two_files(spark)
    path = f"{scratch}/raw"
    assert land_raw(f.where("source_file = 'a.csv'"), path) == 3
    assert land_raw(f, path) == 1
    assert land_raw(f, path) == 0
    counts = {(r["program_year_key"], r["state_key"]): r["row_count"]
              for r in partition_counts(spark, path, layer_schema(f)).collect()}
    assert counts == {("2025", "TX"): 1, (None, None): 2, ("2025.0", "NY"): 1}
    layer = read_layer(spark, path, layer_schema(f)).drop("program_year_key", "state_key")
    assert sorted(map(tuple, layer.collect()), key=repr) == sorted(map(tuple, f.collect()), key=repr)


def test_streaming_landing_takes_each_file_once(spark, scratch):
    f = two_files(spark)
    source = f"{scratch}/incoming"
    f.where("source_file = 'a.csv'").coalesce(1).write.parquet(f"{source}/a")
    layer, checkpoint = f"{scratch}/layer", f"{scratch}/checkpoint"
    land_new_files(spark, f"{source}/*", layer, checkpoint, f.schema)
    land_new_files(spark, f"{source}/*", layer, checkpoint, f.schema)
    assert read_landed(spark, layer, layer_schema(f)).count() == 3
    f.where("source_file = 'b.csv'").coalesce(1).write.parquet(f"{source}/b")
    land_new_files(spark, f"{source}/*", layer, checkpoint, f.schema)
    assert read_landed(spark, layer, layer_schema(f)).count() == 4
