"""The text operators applied to stored tables.

Each function takes ``(spark, base_dir)``, reads the Parquet tables
``documents`` (or ``pages``) and, where it learns, ``labels`` under ``base_dir``, and returns one
row per document (or page).  Tokenizer files lie in the folder that the environment
variable ``TOKENIZER_DIR`` names on every machine.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apflow.llm import bpe, language, mixing, quality, rules, simhash, substrings, token_counts, toxicity, url_filters
from apflow.llm.samples import fold

#: Longest input of a training context in tokens.
CONTEXT = 1024
#: Which pages a crawl may use: host, path and verdict.
CRAWL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token ids of every document and their decoded text, as counts and digests for comparing runs."""
    decoded = bpe.encode(_table(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"), decoded_col="decoded")
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def ruled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts that quality rules read, and which documents to keep.

    Very short texts and texts that mostly repeat themselves go at once; the rules' votes decide on the rest.
    """
    judged = rules.judge(_table(spark, base_dir, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id", *rules.COUNTS, failed.alias("base_failed"), (~failed & (F.col("p_good") >= 0.5)).alias("kept"), "p_good"
    )


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document; the labels of one fold in three are held out."""
    held_out = fold(F.col("doc_id"), 3) == 1
    labels = _table(spark, base_dir, "labels").where(~held_out)
    scored = quality.score_quality(_table(spark, base_dir, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_budgets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed one training context."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", n_bytes.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > CONTEXT).alias("over_limit"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document after passages of 50 words that an earlier one holds are cut."""
    cut = substrings.remove_repeated_passages(_table(spark, base_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    kept = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2(kept, 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document; the labels of one fold in four are held out."""
    held_out = fold(F.col("doc_id"), 4) == 2
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    model = toxicity.learn_toxicity(docs, _table(spark, base_dir, "labels").where(~held_out))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def predicted_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document; the known languages of one fold in five are held out."""
    held_out = fold(F.col("doc_id"), 5) == 0
    docs = _table(spark, base_dir, "documents")
    model = language.learn_languages(docs.where(~held_out))
    found = language.predict_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_table(spark, base_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents repeated so that large sources weigh less, in random order."""
    return mixing.mix_sources(_table(spark, base_dir, "documents"), copy_col="copy")



def judged_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which rule allows or blocks the URL of every page."""
    pages = _table(spark, base_dir, "pages").select("page_id", "url")
    return url_filters.judge_urls(pages, url_filters.filter_rules(spark, CRAWL_RULES)).drop("url")
