"""Token ids, packing, token files and byte-level BPE against the tokenizer libraries."""

import base64
import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from paymart.llm.byte_pairs import byte_pairs, decode_bytes, encode_bytes, read_ranks
from paymart.llm.packing import pack_documents
from paymart.llm.token_files import LEAST_COUNT, compress, expand, read_token_files, write_token_files
from paymart.llm.tokens import PieceCache, chunk_encoder, read_definition

# Made-up texts with what splits oddly: runs of space, contractions, controls, other scripts.
TEXTS = ["", None, " a  b\n\nc ", "x\x00y z", "<|endoftext|> q", "it's  'll　a b'd", "é ̈a  12 ß", "ΑΣ'S\tq\x1cz", "word " * 3000, "H\u0331 a<|ENDOFTEXT|>", "é, É. œ; Σ! don't.. x,y"]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected(name, end_id):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [np.array(e.ids + [end_id], "<u4") for e in tokenizer.encode_batch([t or "" for t in TEXTS], add_special_tokens=False)]


def docs(spark, texts=TEXTS):
    # An extra column has the name of one that the operators make.
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunks_give_the_ids_of_whole_texts(name):
    ids, counts = chunk_encoder(read_definition(tokenizer_file(name))).encode(pa.array(TEXTS))
    for got, want in zip(np.split(ids, np.cumsum(counts)[:-1]), expected(name, 0)):
        assert got.tolist() == want[:-1].tolist()


def test_a_full_cache_keeps_the_pieces_in_use():
    encoded = []

    def encode(pieces):
        encoded.extend(pieces)
        return [np.array([ord(c) for c in p], np.uint32).tobytes() for p in pieces]

    cache = PieceCache(encode, cached=4)
    for pieces in (["ab", "c", "", "d"], ["c", "ab", "e", "c"], ["ab", "f", "c", "e"]):
        ids, lengths = cache.ids(pa.array(pieces))
        assert "".join(map(chr, ids)) == "".join(pieces) and lengths.tolist() == list(map(len, pieces))
    assert encoded == ["ab", "c", "", "d", "e", "f"]


def test_pieces_fill_sequences_without_gaps(spark):
    rows = pack_documents(docs(spark), tokenizer_file("byte_bpe_50k.json"), keep=["doc_id", "ids"]).collect()
    rows.sort(key=lambda r: (r["sequence_id"], r["offset"]))
    place = 0
    for r in rows:
        assert r["sequence_id"] * 1024 + r["offset"] == place and r["offset"] + r["length"] <= 1024
        place += r["length"]
    for doc, want in enumerate(expected("byte_bpe_50k.json", 0)):
        own = sorted((r["start"], bytes(r["ids"])) for r in rows if r["doc_id"] == doc)
        assert b"".join(ids for _, ids in own) == want.tobytes()


def test_token_files_read_back_in_key_order(spark):
    blocks = write_token_files(docs(spark), tokenizer_file("word_bpe_49k.json"), files=3, block_ids=50)
    start = 0
    for row, want in zip(read_token_files(blocks).orderBy("key").collect(), expected("word_bpe_49k.json", 1)):
        assert (row["start"], row["n_tokens"], zlib.crc32(row["ids"])) == (start, len(want), zlib.crc32(want.tobytes()))
        start += len(want)


def test_grammar_expands_from_any_place():
    rng = np.random.default_rng(0)
    for ids in (np.zeros(0, np.uint32), np.full(999, 7, np.uint32), rng.zipf(1.3, 20_000).clip(0, 1 << 31).astype(np.uint32)):
        block = compress(ids)
        assert (expand(block) == ids).all()
        assert (expand(block, 300, 777) == ids[300:777]).all()
        # Of equal neighbours every second pair counts, so twice the least count may remain.
        pairs = Counter(zip(block["sequence"].tolist(), block["sequence"].tolist()[1:]))
        assert all(n < (2 * LEAST_COUNT if a == b else LEAST_COUNT) for (a, b), n in pairs.items())


def test_byte_pairs_agree_with_tiktoken_and_decode(spark):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    coder = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=table, special_tokens={})
    rng = np.random.default_rng(1)
    odd = ["".join(rng.choice(list("ab'sretvldm 12 \n\t,'!é　𝒳٣"), rng.integers(0, 14))) for _ in range(4000)]
    ids, counts = byte_pairs(ranks).encode(pa.array(odd))
    assert [i.tolist() for i in np.split(ids, np.cumsum(counts)[:-1])] == [coder.encode_ordinary(t) for t in odd]
    rows = decode_bytes(encode_bytes(docs(spark), ranks), ranks).orderBy("doc_id").collect()
    for row, text in zip(rows, TEXTS):
        data = (text or "").encode()
        assert hashlib.sha256(row["decoded"]).digest() == hashlib.sha256(data).digest()
        assert (row["ends"] or [0])[-1] == len(data)
    assert encode_bytes(docs(spark, []), ranks).count() == 0


def test_long_pre_tokens_merge_as_tiktoken_does():
    tiktoken = pytest.importorskip("tiktoken")
    coder = byte_pairs(read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")))
    library = tiktoken.Encoding("own", pat_str=r"\S+", mergeable_ranks=coder.ranks, special_tokens={})
    rng = np.random.default_rng(2)
    for letters, size in (("abcdefghijklmnopqrstuvwxyz", 200_000), ("ab", 3000), ("a", 1001), ("é𝒳z", 900)):
        word = "".join(rng.choice(list(letters), size))
        assert np.frombuffer(coder.merge(word.encode()), np.uint32).tolist() == library.encode_ordinary(word)
