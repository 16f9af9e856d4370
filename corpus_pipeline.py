"""Prepare a corpus for training: from raw documents to token ids.

``STAGES`` lists the steps in order.  Each takes the session, the documents that
the step before kept, and the folder of the stored tables.  ``run`` stores every
step's result under the shared checkpoint folder and continues from the stored
copy, so that a lost executor never costs more than one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apflow.llm import bpe, language, mixing, simhash, substrings
from apflow.llm.queries import tokenizer_file
from apflow.session import new_run_dir


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep documents whose text is in a language; texts without letters go.

    Without a document of known language there is nothing to learn from, and the stage fails.
    """
    model = language.learn_languages(docs)
    if not model.languages:
        raise ValueError("no document names its language: fill the column lang for some of each language")
    found = language.predict_languages(docs, model)
    return found.where(F.col("lang_pred") != language.UNKNOWN).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; documents with nothing left go."""
    cut = substrings.remove_repeated_passages(docs)
    left = cut.where((F.size("removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat and shuffle documents so that large sources weigh less."""
    return mixing.mix_sources(docs)


def encoded(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to."""
    return bpe.encode(docs, tokenizer_file("word_bpe_49k.json"), decoded_col="decoded")


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeats),
    ("mixing", mixed),
    ("encoding", encoded),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the ``documents`` table under ``base_dir``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
