"""Turn a table of documents into token files for training, in five stages.

Each stage takes the documents that the one before it kept.  Its result is
written as Parquet and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tokenlake.llm import decontamination, jaccard_join, mixing, quality_classifier, queries, token_files
from tokenlake.sources.paths import scratch_dir, stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier scores below one half."""
    model = queries.quality_model(spark, sf_dir)
    return quality_classifier.keep_good(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard_join.keep_one_of_each(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that repeat benchmark items over a twentieth of their words."""
    found = decontamination.find_contamination(docs, queries.table(spark, sf_dir, "benchmark"))
    dirty = found.filter(decontamination.contaminated(found)).select("doc_id")
    return docs.join(stored(dirty, "contaminated-documents"), "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and thin documents until each source has its target share of words."""
    return mixing.mix(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files; the result lists each document's place in them."""
    path = scratch_dir(spark, "corpus-token-ids")
    token_files.write_tokens(docs, queries.tokenizer_file(), queries.END_ID, path)
    return token_files.read_tokens(spark, path).drop("ids")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_texts),
    ("source mix", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents`` of a data folder; returns the last one's result."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
