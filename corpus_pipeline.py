"""A training corpus from raw documents: reject poor and toxic ones, keep one of
each group of near copies, drop benchmark leaks, mask secrets, mix sources.

Each stage takes and returns documents; the last returns how often the mix
takes each. A stage's result is written before the next one reads it. All other
columns of the documents pass through, whatever their names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickhouse.llm import decontaminate, jaccard_join, mixing, queries, quality_classifier, secret_scan
from tickhouse.session import materialize


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores before it if the documents have such a column."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name = "_" + name
    return name


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = queries.quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    score = unused_name(docs, "quality")
    return quality_classifier.score_documents(docs, model, score_col=score).where(F.col(score) >= 0.5).drop(score)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies, once."""
    groups = jaccard_join.similar_documents(docs)
    kept = docs.join(groups.where("component_id <> doc_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    # Only rows that share an id can be repeated; as a rule there are none.
    shared = materialize(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "shared-ids")
    if shared.isEmpty():
        return kept
    return kept.join(shared, "doc_id", "left_anti").unionByName(
        kept.join(shared, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which benchmark passages take less than a twentieth."""
    overlap = decontaminate.benchmark_overlap(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    leaks = overlap.where(decontaminate.is_contaminated()).select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced by their kind."""
    spans, masked = unused_name(docs, "spans"), unused_name(docs, "masked")
    found = secret_scan.find_secrets(docs, spans_col=spans).withColumn(masked, secret_scan.redacted(F.col("text"), F.col(spans)))
    n_chars = F.when(F.size(spans) > 0, F.length(masked).cast("long")).otherwise(F.col("n_chars"))
    return found.withColumns({"text": F.col(masked), "n_chars": n_chars}).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """How often the mix takes each document."""
    return mixing.mix_sources(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", mask_secrets),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = queries.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
