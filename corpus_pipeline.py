"""From raw documents to packed training sequences, in five stages.

Each stage is a function of ``(spark, docs, base_dir)``.  Its result is written
as Parquet and read again as the next stage's documents, so a run that stops can
go on from the last stage that was written, and no stage's plan grows with the
ones before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.batches import stored
from tillwise.llm.decontamination import benchmark_matches
from tillwise.llm.line_dedup import drop_repeated_lines
from tillwise.llm.packing import pack_pieces, tokenized_pieces
from tillwise.llm.quality import QuadraticDiscriminant, document_statistics, good_documents
from tillwise.llm.queries import held_out
from tillwise.llm.simhash import near_duplicates


#: The number that a row has while its stage runs.
ROW = "row_number_in_stage"


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = (spark.read.parquet(f"{base_dir}/labels.parquet").where(~held_out())
              .select("doc_id", F.col("quality").alias("label")))
    model = QuadraticDiscriminant.fit(document_statistics(docs).join(labels, "doc_id"))
    return good_documents(docs, model, threshold=0.3)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take out lines that recur across documents."""
    other = tuple(c for c in docs.columns if c not in ("doc_id", "text", "n_chars"))
    return (drop_repeated_lines(docs, carry=other)
            .withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the first row of each group of near copies.

    Rows get numbers of their own, stored with them, so that rows which repeat an id or have none count singly.
    """
    numbered = stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered-documents")
    copies = near_duplicates(numbered, id_column=ROW).where(F.col("doc_id") != F.col("component_id"))
    return numbered.join(copies.select(F.col("doc_id").alias(ROW)), ROW, "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that contain a passage of a benchmark.

    Another text under the same id, or also without an id, stays.
    """
    found = (benchmark_matches(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet")).where(F.col("n_hit") > 0)
             .select(F.col("doc_id").alias("found_id"), "text_hash"))
    same = docs["doc_id"].eqNullSafe(found["found_id"]) & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == found["text_hash"])
    return docs.join(found, same, "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Tokenise the documents and place them in training sequences."""
    return pack_pieces(tokenized_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_shared_lines),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over ``<base_dir>/documents.parquet``; returns the packed pieces."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.lower().replace(" ", "-"))
    return docs
