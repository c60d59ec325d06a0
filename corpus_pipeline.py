"""Prepare a corpus for training: from raw documents to packed token sequences.

Each stage takes what the one before it kept, as a table of documents, and returns what
it keeps with the same columns; the last one returns packed pieces.

Every row is judged by its own text. Ids may be missing or repeated: stages that drop rows
number them first, so a document never goes because of another one with its id. Rows that
repeat each other are copies, of which one stays. A null text has no words: it is kept until
the quality stage finds it bad, and packs as an end mark alone. Further columns are carried
along, whatever their names, and an empty table gives an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.llm import decontamination, near_duplicates, packing, quality_classifier, secret_scan
from latewatch.llm.store import stored
from latewatch.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier, fitted on the labelled ones, takes for bad.

    Documents without labels, or a corpus without any, are judged alike: in doubt a
    document stays.
    """
    measured = docs.withColumn("_statistics", quality_classifier.statistics(F.col("text")))
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "quality")
    labelled = stored(measured.select("doc_id", "_statistics").join(labels, "doc_id").select("_statistics", "quality"), "labelled-statistics")
    model = quality_classifier.fit(labelled, "_statistics", "quality")
    return measured.where(quality_classifier.score(model, F.col("_statistics")) >= 0.5).select(docs.columns)


def numbered_rows(docs: DataFrame) -> DataFrame:
    """`docs` with a number for each row, in a table, where it stays the same."""
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    rows = numbered_rows(docs)
    copies = near_duplicates.near_duplicates(rows, shingle_words=5, percent=80, key="_row").where("not kept")
    return rows.join(copies.select(F.col("doc_id").alias("_row")), "_row", "left_anti").select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark, changed or not."""
    rows = numbered_rows(docs)
    copies = decontamination.find_copies(rows, read_table(spark, sf_dir, "benchmark"), key="_row")
    return rows.join(copies.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts, and count their characters anew."""
    clean = docs.withColumn("text", secret_scan.without_secrets(F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of at most 1024."""
    return packing.pack_documents(docs, os.environ["TOKENIZER_DIR"], 1024)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_copies),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
