"""The text operators applied to the tables of a data folder: ``query(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenlake.llm import (
    decontamination,
    embedding_copies,
    jaccard_join,
    licenses,
    mixing,
    quality_classifier,
    quality_rules,
    repeated_passages,
    secrets,
    token_files,
    url_templates,
)
from tokenlake.sources.paths import scratch_dir

#: Verdicts stated in advance, as (verdict, host and path).
URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]

#: The id that ends each document in the token files.
END_ID = 2


def tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by its URL, by stated rule or learned template."""
    return url_templates.judge_urls(table(spark, data_dir, "pages"), URL_RULES)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes from each document, repeats counted."""
    drawn = mixing.draw_mix(table(spark, data_dir, "documents"))
    return drawn.select(
        "doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of every document and whether the quality rules keep it."""
    return quality_rules.judge_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def write_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids, read the files back and list what they hold."""
    path = scratch_dir(spark, "token-ids")
    token_files.write_tokens(table(spark, data_dir, "documents"), tokenizer_file(), END_ID, path)
    return token_files.read_tokens(spark, path).drop("ids")


def held_out(doc_id: Column) -> Column:
    """Every third document by checksum of its id is kept from training."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def quality_model(spark: SparkSession, data_dir: str) -> quality_classifier.Model:
    """The classifier fitted to the labelled documents that are not held out."""
    labels = table(spark, data_dir, "labels").select("doc_id", "quality")
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    return quality_classifier.train(documents, labels.filter(~held_out(F.col("doc_id"))))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model that never saw the held-out third."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    scored = quality_classifier.score(documents, quality_model(spark, data_dir))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"),
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts of the base kinds and all places."""
    found = secrets.find_secrets(table(spark, data_dir, "documents"))
    base = [rule.kind for rule in secrets.BASE_RULES]
    spans = F.arrays_zip("kinds", "starts", "ends")
    listed = lambda items: F.array_join(F.transform(items, lambda s: F.concat_ws(":", s["kinds"], s["starts"], s["ends"])), ",")
    count = lambda kind: F.size(F.filter("kinds", lambda k: k == kind)).cast("long")
    base_spans = F.filter(spans, lambda s: s["kinds"].isin(base))
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in base], F.sha2(listed(base_spans), 256).alias("base_sha256"), listed(spans).alias("spans"))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that every document names."""
    return licenses.find_licenses(table(spark, data_dir, "documents"))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    found = decontamination.find_contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.contaminated(found).alias("contaminated"),
        "n_near",
    )


def link_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return jaccard_join.link_documents(table(spark, data_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without passages that stand earlier in the corpus."""
    return repeated_passages.remove_repeats(table(spark, data_dir, "documents")).drop("kept")


def link_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicate embeddings that every vector belongs to."""
    return embedding_copies.link_vectors(table(spark, data_dir, "embeddings"))


def describe_runs(found: DataFrame) -> DataFrame:
    """Each document's most repetitive run, and digests of all its runs and of its shortened text."""
    # Equal ratios of numbers this small are equal as doubles, and different ones differ.
    order = lambda r: F.struct((-r["length"] / r["period"]).alias("below"), r["start"], r["period"], r["length"])
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    top = found.withColumn("top", F.array_min(F.transform("runs", order)))
    return top.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("top.start").alias("start"),
        F.col("top.length").alias("length"),
        F.col("top.period").alias("period"),
        F.expr("(1000 * top.length) div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
