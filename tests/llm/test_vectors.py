"""Vector links and nearest neighbours against brute force, with odd rows."""

import numpy as np

from paymart.llm.cover_tree import block_pairs, near_vectors
from paymart.llm.vector_search import nearest_vectors


def table(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 8))
    vectors = np.repeat(centres, 10, axis=0) + rng.normal(scale=0.12, size=(400, 8))
    vectors[5] = vectors[6] = vectors[7]
    odd = [None, [0.0] * 8, [float("nan")] * 8, [1.0], [None] * 8]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(400 + i, v) for i, v in enumerate(odd)]
    return vectors, spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def test_links_match_brute_force(spark):
    vectors, df = table(spark)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    label = np.arange(400)
    while not (new := np.where(linked, label[None, :], 400).min(axis=1)).tolist() == label.tolist():
        label = new
    got = {r["vec_id"]: r for r in near_vectors(df).collect()}
    assert len(got) == 405
    assert [got[i]["n_links"] for i in range(405)] == [*(linked.sum(axis=1) - 1), 0, 0, 0, 0, 0]
    assert [got[i]["component_id"] for i in range(405)] == [*label, *range(400, 405)]


def test_neighbours_are_found_and_ordered(spark):
    vectors, df = table(spark)
    rows = nearest_vectors(df, df.where("vec_id % 20 = 0"), k=10).collect()
    hits = 0
    for query in range(0, 400, 20):
        worth = vectors @ vectors[query]
        worth[query] = -np.inf
        own = sorted((r["rank"], r["vec_id"]) for r in rows if r["query_id"] == query)
        hits += len({v for _, v in own} & set(np.argsort(-worth)[:10].tolist()))
    assert hits >= 0.9 * 200


def test_vectors_of_a_rarer_length_are_compared_too(spark):
    rows = [(i, [1.0, float(i)]) for i in range(6)] + [(9, [3.0]), (10, [2.0]), (11, [-1.0]), (12, [2.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    links = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors(df).collect()}
    assert [links[i] for i in range(9, 13)] == [(2, 9), (2, 9), (0, 11), (2, 9)]
    near = nearest_vectors(df, df.where("vec_id IN (9, 2)"), k=2).collect()
    got = sorted((r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in near)
    assert got == [(2, 1, 5, 11.0), (2, 2, 4, 9.0), (9, 1, 10, 6.0), (9, 2, 12, 6.0)]


def test_blocks_meet_without_a_shuffle(spark, scratch):
    rows = [(i, 0, [float(i), 0.0], 0.5, bytes(8)) for i in range(4)]
    spark.createDataFrame(rows, "pivot int, part int, centre array<double>, radius double, vectors binary").write.parquet(f"{scratch}/blocks")
    pairs = block_pairs(spark.read.parquet(f"{scratch}/blocks"), 0.95)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    found = sorted((r["pivot"], r["other_pivot"]) for r in pairs.collect())
    assert found == [(0, 0), (0, 1), (1, 1), (1, 2), (2, 2), (2, 3), (3, 3)]
