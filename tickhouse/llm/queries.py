"""Jobs over a folder of tables: ``(spark, data_dir) -> DataFrame``.

Each applies one operator to a whole table and returns its full result."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tickhouse.llm import (decontaminate, jaccard_join, lexical_search, mixing, quality_classifier, quality_rules,
                            repeated_spans, repeated_windows, secret_scan, vector_codes)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 90% of their three-word shingles."""
    return jaccard_join.similar_documents(read_documents(spark, data_dir), n=3, percent=90)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition and symbol counts, and the quality verdict, per document."""
    return quality_rules.judge_quality(read_documents(spark, data_dir))


def joined_spans(spans: Column) -> Column:
    """Spans as text, ``kind:start:end``, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def spans_of(kinds: list[str]) -> Column:
    return F.filter("spans", lambda s: s["kind"].isin(kinds))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds credentials, with counts of the basic kinds."""
    basic = ["assign", "access", "hex"]
    return secret_scan.find_secrets(read_documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id",
        *(F.size(spans_of([kind])).cast("long").alias(f"n_{kind}") for kind in basic),
        F.sha2(joined_spans(spans_of(basic)), 256).alias("base_sha256"),
        joined_spans(F.col("spans")).alias("spans"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document is taken so that sources meet their targets."""
    return mixing.mix_sources(read_documents(spark, data_dir))


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how much of them."""
    overlap = decontaminate.benchmark_overlap(read_documents(spark, data_dir),
                                              spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return overlap.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                          F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                          decontaminate.is_contaminated().alias("contaminated"))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality_classifier.QualityModel:
    """A model of good documents: of quality and not toxic. One known fault is
    enough for a bad label; both sides must be known for a good one."""
    good = F.when((F.col("quality") == 0) | (F.col("toxic") == 1), False).when(
        (F.col("quality") == 1) & (F.col("toxic") == 0), True)
    return quality_classifier.co_train(docs, labels.select("doc_id", good.alias("good")), ["lang", "source", "n_chars"])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The classifier's score and verdict for every document."""
    docs = read_documents(spark, data_dir)
    model = quality_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return quality_classifier.score_documents(docs, model).select(
        "doc_id", "quality", (F.col("quality") >= 0.5).alias("kept"))


def unrepeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes that occur
    elsewhere too, as lengths and a digest."""
    return repeated_spans.remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def unrepeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without runs of 35 words that occur
    elsewhere too, as counts and a digest."""
    return repeated_windows.remove_repeated_windows(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that answer each benchmark item best."""
    return lexical_search.search(read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding as 16 one-byte codes, with its error and a digest of the
    codebooks."""
    coded, books = vector_codes.compress_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return vector_codes.error_by_label(coded).select(
        "vec_id", F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "").alias("code"),
        "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
