"""Sharding, repeated lines, near-copies, toxicity and page text on small made-up rows."""

import collections
import random
import tracemalloc

import numpy as np
import pyarrow as pa

from paymart.llm import toxicity
from paymart.llm.line_templates import drop_repeated_lines
from paymart.llm.near_copies import count_words, keep_one_of_each_class, near_copy_classes
from paymart.llm.page_samples import PageMaker
from paymart.llm.page_text import train_page_model
from paymart.llm.page_tree import parse
from paymart.llm.sharding import assign_shards
from paymart.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity, text_grams


def words(rng, n):
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n)]


def test_shards_differ_by_one_row_even_with_a_hot_key(spark):
    rows = [(i if i % 3 else None, "s") for i in range(1000)]
    placed = assign_shards(spark.createDataFrame(rows, "key long, shard string"), "key", 7).collect()
    slots = collections.defaultdict(list)
    for r in placed:
        slots[r["shard"]].append(r["slot"])
    assert len(placed) == 1000 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_one_more_shard_moves_few_rows_and_another_layout_none(spark):
    rows = spark.range(8000).selectExpr("id AS key", "id % 7 AS other")
    shard = lambda df, n: {r["key"]: r["shard"] for r in assign_shards(df, "key", n).collect()}
    before, again, grown = shard(rows, 20), shard(rows.repartition(5, "other"), 20), shard(rows, 21)
    assert before == again
    # A new shard takes its share; the rest is what overflows a shard's bound.
    assert sum(before[k] != grown[k] for k in before) < 0.3 * len(before)


def test_line_dedup_keeps_columns_of_any_name(spark):
    columns = ["_key", "_dropped", "_digest", "_lines", "lines", "dropped", "key", "row", "digest"]
    rows = [(i, "only one line of some words", *[c] * len(columns)) for i, c in enumerate("ab")]
    df = spark.createDataFrame(rows, ["doc_id", "text", *columns])
    got = sorted(drop_repeated_lines(df).drop("n_lines").collect())
    assert [tuple(r) for r in got] == [(*rows[0], 0), (1, "", *rows[1][2:], 1)]


def test_lines_of_earlier_documents_go_with_their_variable_fields(spark):
    docs = [(1, "own line number one here\nprinted on day 12 at noon sharp"), (2, "printed on day 7 at noon sharp\na line that only two has"), (3, None), (4, ""), (4, ""), (None, "x\nx")]
    got = drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    texts = sorted((r["doc_id"] or 0, r["text"] or "", r["n_dropped"]) for r in got)
    assert texts == [(0, "x\nx", 0), (1, docs[0][1], 0), (2, "a line that only two has", 1), (3, "", 0), (4, "", 0), (4, "", 0)]


def test_short_lines_of_earlier_documents_go_only_if_equal(spark):
    docs = [(1, "All rights reserved.\n\nPage 3"), (2, "own\n\nAll rights reserved."), (3, "All rights waived.\nPage 12\nread all rights reserved.")]
    got = drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in got} == {1: docs[0][1], 2: "own\n", 3: "All rights waived.\nread all rights reserved."}


def test_lines_follow_any_template_of_their_leaf(spark):
    common, other = "the shop is closed on monday morning again", "the shop is proud to present {} tonight"
    texts = [common, common, common, other.format("alice"), other.format("bob"), "the shop is proud of its new red door"]
    got = drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r["n_dropped"] for r in sorted(got)] == [0, 1, 1, 0, 1, 0]


def test_near_copies_match_brute_force(spark):
    rng = random.Random(4)
    texts = [" ".join(words(rng, 200)) for _ in range(6)]
    for base in texts[:3]:
        for edits in (1, 3, 40):
            changed = base.split()
            for place in rng.sample(range(200), edits):
                changed[place] = "edited"
            texts.append(" ".join(changed))
    texts += [texts[0], "", None, " \n"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["class_id"] for r in near_copy_classes(rows).collect()}
    assert [got[i] for i in range(len(texts))] == [0, 1, 2, 3, 4, 5, 0, 0, 8, 1, 1, 11, 2, 2, 14, 0, 16, 16, 16]
    kept = keep_one_of_each_class(rows.union(rows))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(got.values()))


def test_toxicity_finds_unseen_spellings(spark):
    rng = random.Random(5)
    texts, labels = [], []
    for i in range(1200):
        own = words(rng, 80)
        if i % 4 == 0:  # made-up insults that share a stem
            own[rng.randrange(80)] = own[rng.randrange(80)] = "zzkrump" + "".join(rng.choices("abcde", k=3))
        texts.append(" ".join(own))
        labels.append(int(i % 4 == 0))
    rows = list(zip(range(900), texts, labels))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(table.drop("toxic"), table.drop("text"))
    found = model.scores(pa.array(texts[900:])) >= 0.5
    assert (found == np.array(labels[900:])).mean() > 0.97
    assert np.isfinite(model.scores(pa.array(["", None, "!"]))).all()


def test_toxicity_sample_has_one_of_each_text(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(toxicity, "train", lambda *made: seen.append(made))
    rows = [(f"clean text {i % 40}", 0) for i in range(400)] + [("made-up insult", 1)] * 9 + [(None, 1), ("unsure", None)]
    table = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, toxic int")
    fit_toxicity(table.drop("toxic"), table.drop("text"), sample=20)
    fit_toxicity(table.drop("toxic"), table.drop("text").where("toxic > 1"))
    (grams, shares, counts, labels, shift), none = seen
    assert len(counts) == 21 and labels.tolist() == [0] * 20 + [1] and len(grams) == len(shares) == counts.sum() > 0
    assert np.isclose(shift, np.log(10 / 401 * 21 / 2)) and [len(x) for x in none[:4]] == [0] * 4 and none[4] == 0


def test_text_grams_average_over_words():
    texts = ["Abc abc xy", "", None, "!", "étude " * 70]
    grams, shares, counts = text_grams(pa.array(texts))
    ends = np.append(0, np.cumsum(counts))
    # Every word's n-grams share out its part of the average; a short text counts as 50 words.
    totals = [shares[a:b].sum() for a, b in zip(ends, ends[1:])]
    assert np.allclose(totals, [3 / 50, 0, 0, 0, 1], atol=1e-5)
    assert all(len(set(grams[a:b])) == b - a for a, b in zip(ends, ends[1:]))


def test_scores_keep_columns_of_any_name(spark):
    rows = spark.createDataFrame([(1, "a", "b", 2.0)], "_text long, text string, text_ string, score double")
    scored = score_toxicity(rows, ToxicityModel(np.zeros(toxicity.BUCKETS, np.float32), 0.0)).first()
    assert scored.asDict() == {"_text": 1, "text": "a", "text_": "b", "score": 0.5}


def test_page_text_of_unseen_pages():
    maker, model = PageMaker(99), train_page_model()
    pages = [maker.page() for _ in range(200)]
    got = model.texts([html for html, _ in pages])
    assert np.mean([text == " ".join(lines) for text, (_, lines) in zip(got, pages)]) > 0.75
    assert model.texts(["", "a &lt; b"]) == ["", "a < b"]


def test_the_headline_in_an_articles_own_header_is_kept():
    story = "".join(f"<p>{' '.join(words(random.Random(i), 50))}.</p>" for i in range(3))
    site = '<header><h1>Site name</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav>'
    page = f"<body>{site}<article><header><h1>Big news</h1></header>{story}</article><footer>Imprint</footer></body>"
    alone = f"<article><header><h1>Big news</h1></header>{story}</article>"
    text = "Big news " + " ".join(" ".join(words(random.Random(i), 50)) + "." for i in range(3))
    assert train_page_model().texts([page, alone]) == [text, text]


def test_hidden_elements_hide_only_their_own_contents():
    lines = lambda html: [line for _, line in parse(html).lines]
    unclosed = "<div><select></div><article><p>one <svg/>two</p><object data=/a/><p>three</p><canvas><p>four</p></article>"
    assert lines(unclosed + "<p>five<title>six") == ["one two", "three", "four", "fivesix"]
    assert lines("<p>a<svg><svg><text>no</text></svg>no</svg> b<select><option>no</select><script>'<p>no'</script>") == ["a b"]
    assert lines("<p>so <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>no</annotation></math> holds") == ["so x=2 holds"]


def test_counting_words_takes_little_memory_beside_the_texts():
    texts = pa.array([" ".join(words(random.Random(i), 500)) for i in range(1500)])
    tracemalloc.start()
    (found,) = count_words(iter([pa.RecordBatch.from_arrays([texts], names=["text"])]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.column("n")[-1].as_py() == 1500
    assert peak < 50 << 20
