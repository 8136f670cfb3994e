"""From raw documents to training windows, in stages that each rewrite the corpus.

Every stage takes the session, the documents that the stage before has kept,
and the folder of corpus tables, and returns the documents it keeps; the last
one returns the packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import decontamination, labelled, packing, suffix_dedup, toxicity
from salesmart.llm.jaccard_join import jaccard_join
from salesmart.session import scratch_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a lexicon learned from the labels scores 0.5 or more; null texts stay."""
    lexicon = toxicity.fit(*labelled.sample(docs, spark.read.parquet(f"{folder}/labels.parquet"), "toxic"))
    return toxicity.toxicity(docs, lexicon, keep=tuple(COLUMNS)).where("score < 0.5").select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, and repeated rows once."""
    kept = jaccard_join(docs).where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.select(COLUMNS).join(kept, "doc_id", "left_semi").withColumn("_text", F.xxhash64("text"))
    return kept.dropDuplicates(["doc_id", "_text"]).select(COLUMNS)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages out of every document that one with a smaller id has too; null texts become empty."""
    cut = suffix_dedup.drop_repeats(docs).select("row", "text")
    rest = docs.select("doc_id", "lang", "source", F.monotonically_increasing_id().alias("row"))
    return rest.join(cut, "row").withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str, least_words: int = 1) -> DataFrame:
    """Drop documents with ten words in a row of a benchmark item, or all of a shorter item; null texts stay.

    Items of fewer than `least_words` words can be passed over, since a few words are often common wording.
    """
    words = F.regexp_count("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet").where(words >= least_words)
    leaks = decontamination.find_phrases(docs, benchmark).where(F.size("matches") > 0).select("doc_id")
    return docs.select(COLUMNS).join(leaks, "doc_id", "left_anti")


def pack_windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All that is left in training windows of 1024 tokens; TOKENIZER_DIR names the folder of vocabularies."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("decontamination", drop_contaminated),
    ("packing", pack_windows),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the folder's documents; each result is stored in the shared checkpoint folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
