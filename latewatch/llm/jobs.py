"""Jobs over a corpus: each takes the session and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.llm import conversations, decontamination, mixing, packing, quality_classifier, quality_rules, secret_scan
from latewatch.llm import repeats, resampling, token_counts, warc
from latewatch.llm import near_duplicates as similar
from latewatch.llm.store import stored
from latewatch.sources.tables import read_table


def speaker_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation once for each speaker, who is then the assistant."""
    return conversations.rotate_speakers(read_table(spark, data_dir, "conversations"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, equal payloads once, and read these back."""
    return warc.archive_pages(read_table(spark, data_dir, "pages"))


def tokens_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens that each line of each document costs."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"])


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share four fifths of their word pairs; one of each group is kept."""
    return similar.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=2, percent=80)


def quality_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge each document by rules whose weights are learned from the corpus."""
    counts = quality_rules.text_counts(read_table(spark, data_dir, "documents"), ["doc_id"])
    return quality_rules.judge(stored(counts, "text-counts"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a discriminant fitted on two thirds of the labels.

    A document whose `crc32(doc_id)` leaves 1 by division by 3 is held out of the fit.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1
    measured = stored(docs.select("doc_id", quality_classifier.statistics(F.col("text")).alias("x")), "text-statistics")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    model = quality_classifier.fit(measured.where(~held_out).join(labels, "doc_id"), "x", "quality")
    scored = measured.select("doc_id", held_out.alias("held_out"), quality_classifier.score(model, F.col("x")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate credentials in each document, with a digest of the basic kinds."""
    found = read_table(spark, data_dir, "documents").select("doc_id", secret_scan.secret_spans(F.col("text")).alias("s"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds):
        return F.filter("s", lambda s: s["kind"].isin(*kinds))

    base = of(*secret_scan.BASE_KINDS)
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in secret_scan.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("s")).alias("spans"))


def benchmark_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, changed or not."""
    return decontamination.find_copies(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes that occur elsewhere too."""
    found = repeats.repeated_passages(read_table(spark, data_dir, "documents"), least=400)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), "kept_sha256", "kept_text")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens."""
    packed = packing.pack_documents(read_table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"], 1024, with_ids=False)
    return packed.drop("ids")


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a tenth of the documents, those worded like the benchmark with the best chances."""
    docs, benchmark = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return resampling.resample(docs, benchmark).select("doc_id", "n_features", "weight", "score", "rank")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources with weights of 5, 2 and 1 in turn, each document at most three times."""
    mixed = mixing.mix_sources(read_table(spark, data_dir, "documents"), (5, 2, 1), limit=3)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
