"""The corpus operations applied to whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import archives, credentials, main_text, mixing, packing, passages, quality, resampling, shards, simhash, vectors
from ledgerlens.session import shared_dir

SHARDS = 40
SOURCE_WEIGHTS = (3, 1, 2)
VOCABULARY = "word_bpe_49k.json"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeating_weights(sources: list) -> list[int]:
    """Weights 3, 1, 2, 3, 1, 2, ... for sources in order."""
    return [SOURCE_WEIGHTS[i % len(SOURCE_WEIGHTS)] for i in range(len(sources))]


def vocabulary(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all web pages, read the archives back and list their captures in order."""
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "archive", "offset"]
    return archives.capture_histories(_table(spark, data_dir, "pages")).select(*columns)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixing.mixed(_table(spark, data_dir, "documents"), repeating_weights)


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of documents that an earlier document has as well."""
    return passages.repeated_passages(_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 40 shards of near equal size."""
    placed = shards.sharded(_table(spark, data_dir, "documents"), SHARDS, shared_dir(spark, "slot-maps"))
    return placed.withColumn("law", F.lit("bytes")).withColumn("grown_shard", F.lit(None).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    scores = quality.scored(docs, quality.fitted(docs, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash and the group of near duplicates that it is in."""
    groups = simhash.near_groups(_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed token sequences."""
    pieces = packing.packed(_table(spark, data_dir, "documents"), vocabulary())
    length = (F.octet_length("ids") / 4).cast("long").alias("length")
    return pieces.select("doc_id", "start", length, F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-equal embeddings that share a label."""
    return vectors.linked(_table(spark, data_dir, "embeddings"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    texts = main_text.extracted(_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def credential_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the passwords, tokens and keys are in every document."""
    docs = _table(spark, data_dir, "documents")
    found = credentials.found(docs, credentials.word_bits(docs))
    fixed = F.filter("spans", lambda s: s["kind"] != "guess")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    digest = F.sha2(credentials.written_out(fixed), 256).alias("base_sha256")
    return found.select("doc_id", *map(count, credentials.KINDS[:3]), digest, credentials.written_out(F.col("spans")).alias("spans"), "guess_bits")


def target_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much they look like the benchmark's texts."""
    return resampling.drawn(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
