"""Ready-to-run corpus jobs over a folder of tables: each takes (spark, folder).

The folder holds ``documents.parquet`` (doc_id, text, lang, source), ``labels.parquet``,
``pages.parquet`` and ``embeddings.parquet``. Tokenizer files come from the folder that
the environment variable ``TOKENIZER_DIR`` names, unless a job is given another one.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.llm.byte_pairs import decode_bytes, encode_bytes, read_ranks
from paymart.llm.cover_tree import near_vectors
from paymart.llm.line_templates import drop_repeated_lines
from paymart.llm.near_copies import near_copy_classes
from paymart.llm.packing import pack_documents
from paymart.llm.page_text import extract_text, train_page_model
from paymart.llm.sharding import assign_shards
from paymart.llm.source_audit import source_divergence
from paymart.llm.token_files import read_token_files, write_token_files
from paymart.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from paymart.llm.vector_search import nearest_vectors
from paymart.llm.web_archives import read_archives, resolve_revisits, write_archives


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """All documents dealt to shards whose row counts differ by one at most."""
    text = F.coalesce(F.col("text"), F.lit(""))
    slim = table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return assign_shards(slim, "doc_id", shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Documents packed into sequences of 1,024 ids, one row per piece with a checksum of its ids."""
    pieces = pack_documents(docs, tokenizer_file("byte_bpe_50k.json", tokenizers))
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents of a folder packed into sequences of 1,024 ids."""
    return packed(table(spark, folder, "documents"), tokenizers)


def stored_token_ids(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents written as compressed token files and read back, one row per document."""
    blocks = write_token_files(
        table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json", tokenizers)
    )
    return read_token_files(blocks).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def text_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents encoded to byte-level token ids and decoded again, with digests of both."""
    ranks = read_ranks(tokenizer_file("byte_bpe_50k.tiktoken", tokenizers))
    encoded = encode_bytes(table(spark, folder, "documents"), ranks)
    ids = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    slim = encoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"))
    return decode_bytes(slim, ranks).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that earlier documents already had."""
    cleaned = drop_repeated_lines(table(spark, folder, "documents"))
    return cleaned.select("doc_id", "text", "n_lines", "n_dropped")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of near-copies; one document of each class is marked kept."""
    return near_copy_classes(table(spark, folder, "documents")).drop("text_md5")


def held_out(key: str) -> Column:
    """True for the fifth of all keys that no model learns from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """The toxicity model of a folder's labelled documents, the held-out fifth aside."""
    labels = table(spark, folder, "labels").where(~held_out("doc_id")).select("doc_id", "toxic")
    return fit_toxicity(table(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score and verdict, and whether the model could have seen its label."""
    docs = table(spark, folder, "documents")
    scored = score_toxicity(docs, toxicity_model(spark, folder), keep=["doc_id"])
    return scored.select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its links at a cosine of 0.95 or more and its component."""
    return near_vectors(table(spark, folder, "embeddings"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    rows = table(spark, folder, "embeddings")
    return nearest_vectors(rows, rows.where("vec_id % 20 = 0"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    texts = extract_text(table(spark, folder, "pages"), train_page_model())
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def source_distances(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and each source's own words."""
    return source_divergence(table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All web pages written to archives that store equal pages once, and read back from them."""
    records = read_archives(spark, write_archives(table(spark, folder, "pages")))
    return resolve_revisits(records).select(
        F.col("key").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )
