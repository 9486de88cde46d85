"""The audit of sources against plain counting with a regular expression."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa

from paymart.llm import source_audit as module
from paymart.llm.source_audit import source_divergence, words


def plain_audit(docs, least, top):
    counts, documents, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in docs:
        lang, source = lang or "", source or ""
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang, source].update(found)
        documents[lang].update(set(found))
        sources[lang].add(source)
    rows = set()
    for lang, own in sources.items():
        kept = [t for t, n in documents[lang].items() if n >= least]
        whole = sum((counts[lang, s] for s in own), Counter())

        def share(count, term):
            total = sum(count[t] for t in kept)
            return 1 + 1_000_000_000 * (count[term] + 5) // (total + 5 * len(kept))

        for s in own:
            mine = {t: share(counts[lang, s], t) for t in kept}
            pairs = [(-sum(abs(mine[t] - share(counts[lang, o], t)) for t in kept), o.encode()) for o in own - {s}]
            more = [(share(whole, t) - mine[t], t.encode()) for t in kept if counts[lang, s][t] and mine[t] > share(whole, t)]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(more)[:top])):
                rows |= {(lang, s, part, item.decode(), -v, i + 1) for i, (v, item) in enumerate(found)}
    return rows


def made_up_documents():
    rng = random.Random(3)
    letters = ["the", "The", "THE", "straße", "ÉTÉ", "été", "a1b", "it's", "𝒳y", "x_y", "", " \x00", "zebra", "İz"]
    docs = [
        (" ".join(rng.choices(letters, range(1, 15), k=rng.randint(0, 40))), rng.choice(["en", "de"]), f"s{int(rng.expovariate(1))}")
        for _ in range(300)
    ]
    # Nulls, no words, a language without kept terms, repeated rows.
    return docs + docs[:20] + [(None, "en", "silent"), ("12 34", None, None), ("word", "fr", "s1"), ("other", "fr", "s2"), ("the", "en", None)]


def test_results_equal_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(module, "RUN_TERMS", 40)
    docs = made_up_documents()
    df = spark.createDataFrame([(*d, 1) for d in docs], "text string, lang string, source string, term long")
    rows = source_divergence(df, 12, 4).select("lang", "source", "part", "item", "value", "rank").collect()
    assert len(rows) == len(set(rows))
    assert {tuple(r) for r in rows} == plain_audit(docs, 12, 4)


def test_counts_beyond_long_arithmetic_stay_exact(spark):
    n, total = 3_000_000_000_007, 9_000_000_000_011
    df = spark.createDataFrame([(n, total, 17)], "n long, total long, terms long")
    got = df.select(module._share(df.n, df.total, df.terms)).first()[0]
    assert got == 1 + 1_000_000_000 * (n + 5) // (total + 5 * 17)


def test_long_texts_are_cut_between_words(monkeypatch):
    monkeypatch.setattr(module, "PIECE_BYTES", 7)
    text = "aa bbbbbbbbbbbbbbbb cc, dd ee  ffffffff"
    assert [w for piece in words(text) for w in piece] == re.sub("[^a-z]", " ", text).encode().split()


def test_a_text_read_in_pieces_is_one_document_of_its_terms(monkeypatch):
    monkeypatch.setattr(module, "PIECE_BYTES", 16)
    texts = ["aa bb " * 20 + "cc", "bb"]
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 2, "source": ["s"] * 2, "text": texts})
    rows = [tuple(r.values()) for part in module._index(iter([batch, batch])) for r in part.to_pylist()]
    wanted = [("", 0, 4), ("aa", 40, 2), ("bb", 42, 4), ("cc", 2, 2)]
    assert rows == [("en", term, "s", n, docs) for term, n, docs in wanted]


def test_no_documents_give_no_rows(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
