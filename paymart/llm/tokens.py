"""Fast exact token ids for whole texts from a public tokenizer file.

A subword tokenizer spends most of its time on words it has seen before. Both kinds of
tokenizer used here treat white space as a border that no token crosses, so a text's ids
are the ids of its chunks in order. ``ChunkEncoder`` cuts a batch of texts into chunks
with Arrow, encodes each distinct chunk once, and gathers the ids with numpy.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are encoded in groups of about this many bytes, so memory doesn't follow the batch size.
GROUP_BYTES = 4 << 20
# Distinct chunks kept between batches; a full cache starts again with those in use.
CACHED_CHUNKS = 800_000
# White space of any kind, also the control characters that some libraries count as such.
SPACE = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]"
# Letters that are letters in every version of Unicode.
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-Ωα-ωЀ-ҁ"


def groups(texts: pa.Array, group_bytes: int = GROUP_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of ``texts`` that hold about ``group_bytes`` each; a longer text stands alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + group_bytes, "right")))
        yield start, stop
        start = stop


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes start..start+length-1 of every entry, one after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


class PieceCache:
    """Ids of distinct pieces, encoded on first sight and gathered by position.

    ``encode`` takes a list of pieces and gives each one's ids as packed 32-bit integers.
    """

    def __init__(self, encode: Callable[[list], list[bytes]], cached: int = CACHED_CHUNKS):
        self.encode, self.cached = encode, cached
        self.clear()

    def clear(self) -> None:
        self.slots: dict = {}
        self.flat = np.zeros(1 << 16, np.uint32)
        self.starts = np.zeros(1 << 14, np.int64)
        self.used = 0

    def _add(self, pieces: list, ids: np.ndarray, lengths: np.ndarray) -> None:
        need, first = self.used + len(ids), len(self.slots)
        if need > len(self.flat):
            self.flat = np.concatenate([self.flat, np.zeros(max(need, len(self.flat)), np.uint32)])
        if first + len(pieces) + 1 > len(self.starts):
            more = max(len(pieces) + 1, len(self.starts))
            self.starts = np.concatenate([self.starts, np.zeros(more, np.int64)])
        self.flat[self.used : need] = ids
        self.starts[first + 1 : first + 1 + len(pieces)] = self.used + np.cumsum(lengths)
        self.slots.update(zip(pieces, range(first, first + len(pieces))))
        self.used = need

    def _gather(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = self.starts[slots]
        lengths = self.starts[slots + 1] - starts
        return self.flat[ragged(starts, lengths)], lengths

    def ids(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``pieces`` in order, and how many each piece has."""
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False)
        slots = np.fromiter(map(self.slots.get, distinct, repeat(-1)), np.int64, len(distinct))
        known, unknown = slots >= 0, np.flatnonzero(slots < 0)
        if len(self.slots) + len(unknown) > self.cached:
            used = self._gather(slots[known])
            self.clear()
            self._add(distinct[known].tolist(), *used)
            slots[known] = np.arange(len(self.slots))
        if len(unknown):
            slots[unknown] = len(self.slots) + np.arange(len(unknown))
            new = distinct[unknown].tolist()
            found = self.encode(new)
            lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
            self._add(new, np.frombuffer(b"".join(found), np.uint32), lengths)
        return self._gather(slots[coded.indices.to_numpy()] if len(pieces) else np.zeros(0, np.int64))


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the others for U+0100 onwards.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class ChunkEncoder:
    """Token ids of whole texts by a ``tokenizers`` JSON definition; no special tokens are added.

    The library's own normalizer, pre-tokenizer and model do the work. For the commonest
    chunks, whose normal form and split are plain, only its model is called.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        added = self.tokenizer.get_added_tokens_decoder().values()
        # A special token's string in a text is that token, as the library has it.
        self.special = "|".join(re.escape(t.content) for t in added) or "\\x00{2}"
        self.model, self.splitter = self.tokenizer.model, self.tokenizer.pre_tokenizer
        self.lowers = self.tokenizer.normalizer is not None
        # A tokenizer that drops white space has no token for it.
        self.drops_space = not self.tokenizer.encode(" ", add_special_tokens=False).ids
        self.alphabet = byte_alphabet()
        lead, digits = ("", "") if self.drops_space else (" ?", "+")
        runs = "" if self.drops_space else r"|\s+(?!\S)|\s+"
        self.ascii_split = re.compile(
            rf"'s|'t|'re|'ve|'m|'ll|'d|{lead}[A-Za-z]+|{lead}[0-9]{digits}|{lead}[^\sA-Za-z0-9]+{runs}",
            re.ASCII,
        ).findall
        self.cache = PieceCache(self._packed)

    def whole(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text, encoded by the library in one go."""
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _split(self, chunk: str) -> list[str]:
        """The pieces of a chunk, in the letters of the byte-level vocabulary."""
        if chunk.isascii():
            chunk = chunk.lower() if self.lowers else chunk
            word = chunk[1:] if chunk[:1] == " " else chunk
            if word.isalpha():
                return [chunk if word is chunk else self.alphabet[0x20] + chunk[1:]]
            return [p if p.isalpha() else p.translate(self.alphabet) for p in self.ascii_split(chunk)]
        word = chunk[1:] if chunk[:1] == " " else chunk
        if word.isalpha() and max(word) < "\u0250" and "İ" not in word:
            # Such letters are in their normal form already.
            chunk = chunk.lower() if self.lowers else chunk
            return [chunk.encode().decode("latin-1").translate(self.alphabet)]
        if self.lowers:
            chunk = self.tokenizer.normalizer.normalize_str(chunk)
        return [p for p, _ in self.splitter.pre_tokenize_str(chunk)]

    def _packed(self, chunks: list[str]) -> list[bytes]:
        split, tokenize = self._split, self.model.tokenize
        return [array("I", [t.id for piece in split(chunk) for t in tokenize(piece)]).tobytes() for chunk in chunks]

    def _chunks(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Texts cut at white space wherever no token can cross the cut, and the rows left whole."""
        if self.drops_space:
            # Combining marks can depend on the letter's case.
            whole = pc.match_substring_regex(texts, rf"\pM|(?i:{self.special})")
            texts = pc.if_else(whole, "", texts)
            # Fewer distinct chunks: case doesn't count, and a sign after a letter is a piece of its own.
            texts = pc.replace_substring(pc.ascii_lower(texts) if self.lowers else texts, "\n", " ")
            texts = pc.replace_substring_regex(texts, r"(\pL)([.,;:!?])", r"\1 \2")
            return pc.split_pattern(texts, " "), np.flatnonzero(whole.to_numpy(zero_copy_only=False))
        # Runs of white space are tokens of their own: such texts are encoded whole.
        runs = pc.match_substring_regex(texts, f"{SPACE}{SPACE}|{SPACE}$|\\x00|(?i:{self.special})")
        marked = pc.replace_substring(pc.replace_substring(texts, " ", "\x00 "), "\n", "\x00\n\x00")
        # Fewer distinct chunks: a sign after a letter is a piece of its own.
        marked = pc.replace_substring_regex(marked, f"([{LETTERS}])([.,;:!?])", "\\1\x00\\2")
        rows = np.flatnonzero(runs.to_numpy(zero_copy_only=False))
        return pc.split_pattern(pc.if_else(runs, "", marked), "\x00"), rows

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and how many each text has; null is empty."""
        texts = pc.fill_null(texts, "")
        lists, whole = self._chunks(texts)
        ids, lengths = self.cache.ids(lists.flatten())
        ends = np.concatenate([[0], np.cumsum(lengths)])
        borders = ends[np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])]
        counts = np.diff(borders)
        if whole.size:
            parts = np.split(ids, borders[1:-1])
            for row, own in zip(whole, self.whole(texts.take(pa.array(whole)).to_pylist())):
                parts[row] = np.array(own, np.uint32)
                counts[row] = len(own)
            ids = np.concatenate(parts)
        return ids, counts


@lru_cache(maxsize=4)
def chunk_encoder(definition: str) -> ChunkEncoder:
    """One encoder for each definition and Python worker, kept between tasks."""
    return ChunkEncoder(definition)


def read_definition(path: str) -> str:
    """The text of a tokenizer file; Spark ships it to the tasks, so only the driver reads the path."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def binary_rows(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """One binary value of little-endian 32-bit ids for each row."""
    data = np.ascontiguousarray(ids, "<u4")
    offsets = np.concatenate([[0], np.cumsum(counts)]) * 4
    return pa.Array.from_buffers(
        pa.large_binary(), len(counts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    ).cast(pa.binary())
