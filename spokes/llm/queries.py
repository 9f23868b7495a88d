"""The corpus operators applied to a folder of tables: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.llm import (decontamination, exact_dedup, near_copies, packing, piece_encoding, quality, secret_scan, surrogates,
                        token_alignment, token_counts, trie_encoding, url_filter, whitening)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that stand in documents, whole or nearly so."""
    return decontamination.find_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts per kind, all spans, and a digest of the fixed patterns' spans."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = secret_scan.scan(table(spark, data_dir, "documents"))
    base = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the one that stays of all with the same text."""
    index = exact_dedup.DigestIndex(spark, f"text_digests_{uuid.uuid4().hex[:12]}")
    decided = index.add(table(spark, data_dir, "documents"))
    index.drop()
    return decided


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least 0.75 on five-word shingles."""
    return near_copies.link_near_copies(table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by rule or by the character models."""
    return url_filter.judge_urls(table(spark, data_dir, "pages"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over 1,024 tokens long."""
    return token_counts.count_tokens(table(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json"))


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the ids, whose labels are for testing only."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels outside the held-out quarter."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = quality.train(docs, labels.where(~held_out(F.col("doc_id"))))
    return quality.score_documents(docs, model).select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", "predicted")


def packed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents' token ids packed into training rows of 2,048 tokens."""
    return packing.pack_documents(table(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json"))


def without_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with personal data replaced by surrogates, under a key made for this run."""
    return surrogates.replace_personal_data(table(spark, data_dir, "documents"), uuid.uuid4().hex)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    coded = trie_encoding.encode_documents(table(spark, data_dir, "documents"), tokenizer("word_bpe_49k.json"))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of the text decoded from them."""
    coded = piece_encoding.encode_documents(table(spark, data_dir, "documents"), tokenizer("piece_bpe_32k.model"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def white_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates of every embedding on the 16 strongest components, with variance one."""
    return whitening.whiten(table(spark, data_dir, "embeddings"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary stand for each other in every document."""
    found = token_alignment.align_documents(table(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.withColumn("groups_sha256", digest).drop("groups")
