"""The text operators applied to whole tables: functions of ``(spark, base_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.decontamination import benchmark_matches
from tillwise.llm.exact_dedup import exact_duplicates
from tillwise.llm.line_dedup import drop_repeated_lines
from tillwise.llm.packing import pack_pieces, tokenized_pieces
from tillwise.llm.quality import QuadraticDiscriminant, document_statistics, quality_scores
from tillwise.llm.simhash import near_duplicates
from tillwise.llm.toxicity import toxicity_scores
from tillwise.llm.warc import read_warc, write_warc
from tillwise.llm.word_bpe import encode_documents
from tillwise.session import new_work_dir, reuse


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def held_out() -> F.Column:
    """True for the fifth of all documents whose labels no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, which copy of its text stays."""
    return exact_duplicates(_table(spark, base_dir, "documents"))


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, how many lines it has and loses, and the digest of what is left."""
    cleaned = drop_repeated_lines(_table(spark, base_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document cut and packed into sequences of 1024 tokens, with a checksum of each piece's ids."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = tokenized_pieces(_table(spark, base_dir, "documents"), ranks)
    packed = pack_pieces(pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens"))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the smallest id among its near copies."""
    found = near_duplicates(_table(spark, base_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, its words inside passages of 10 benchmark words, and the items they come from.

    ``n_near`` counts the further items that have a passage here with some words up to two places off.
    """
    found = benchmark_matches(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"), slack=2)
    items = lambda keep: F.array_sort(F.array_distinct(F.transform(F.filter("matches", keep), lambda m: m["item_id"])))
    exact = items(lambda m: m["exact"])
    return found.select(
        "doc_id", "n_words", "n_hit", F.size(exact).cast("long").alias("n_items"),
        F.sha2(F.array_join(exact, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size(F.array_except(items(lambda m: ~m["exact"]), exact)).cast("long").alias("n_near"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page as its WARC record says after writing all pages to archives and reading them back."""
    pages, folder = _table(spark, base_dir, "pages"), new_work_dir(spark, "warc")
    records = read_warc(write_warc(pages, folder), folder, payloads=False)
    id_type = pages.schema["page_id"].dataType
    return records.select(F.col("page_id").cast(id_type), "payload_bytes", "payload_digest", "record_type",
                          F.col("refers_to").cast(id_type), "target_uri")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality score of every document, learned from the labels outside the held-out fifth."""
    features = reuse(document_statistics(_table(spark, base_dir, "documents")))
    labels = _table(spark, base_dir, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    scores = quality_scores(features, QuadraticDiscriminant.fit(features.join(labels, "doc_id")))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity score of every document, learned from the labels outside the held-out fifth."""
    labels = _table(spark, base_dir, "labels").where(~held_out()).select("doc_id", F.col("toxic").alias("label"))
    scores = toxicity_scores(_table(spark, base_dir, "documents"), labels)
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The number of tokens of every document, with digests of their ids and of the text decoded from them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = encode_documents(_table(spark, base_dir, "documents"), tokenizer, decoded=True)
    return texts.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
