"""Ready-made jobs over a folder of corpus tables, each returning one table of results."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import decontamination, merkle, packing, quality_classifier, sharding, suffix_dedup, token_counts, toxicity, url_filter, vector_codes
from salesmart.llm.labelled import held_out, sample
from salesmart.session import scratch_path


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def judged(scores: DataFrame, cut: float) -> DataFrame:
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= cut).cast("int").alias("predicted"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity by a lexicon learned from the labels."""
    docs = read(spark, folder, "documents")
    return judged(toxicity.toxicity(docs, toxicity.fit(*sample(docs, read(spark, folder, "labels"), "toxic"))), 0.5)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality by a factorisation machine learned from the labels; good from 0.3."""
    docs = read(spark, folder, "documents")
    model = quality_classifier.fit(*sample(docs, read(spark, folder, "labels"), "quality"), cut=0.3)
    return judged(quality_classifier.quality(docs, model), 0.3)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in training windows of 1024 tokens; TOKENIZER_DIR names the folder of vocabularies."""
    return packing.pack(read(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


#: Language folders of the crawl that are wanted or not: host, path, verdict.
RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, longest fitting rule and verdict."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(read(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards whose row counts differ by one at most."""
    placed = sharding.shard(read(spark, folder, "documents"), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's words inside passages of ten words that a benchmark item has too."""
    found = decontamination.find_phrases(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item"].cast("string"))))
    return found.select(
        "doc_id", "n_words", decontamination.covered(F.col("matches")).alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.size("matches") > 0).alias("contaminated"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 50 bytes that an earlier one has."""
    kept = suffix_dedup.drop_repeats(read(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return kept.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), "kept_sha256")


def counted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens, and whether a context of 512 is too short for it; TOKENIZER_DIR names the folder of vocabularies."""
    counts = token_counts.token_counts(read(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the manifest, checked against a copy in which a third of the texts lost their capitals."""
    docs = read(spark, folder, "documents")
    values = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    spoilt = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 0
    small = merkle.row_digest(*values[:-1], F.translate("text", url_filter.UPPER, url_filter.LOWER))
    leaves = docs.select("doc_id", "lang", merkle.row_digest(*values).alias("leaf"), F.when(spoilt, small).alias("copied"))
    proven = merkle.manifest(leaves, "leaf", "lang", "doc_id")
    folded = proven.withColumn("folded_root", merkle.fold(F.coalesce("copied", "leaf"), F.col("path")))
    return folded.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(merkle.siblings(F.col("path")), 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as a code of four bytes, with the error of each and of all that share its label."""
    codes, books = vector_codes.compress(read(spark, folder, "embeddings"), keep=("label",))
    path = scratch_path(spark, "codes")
    codes.write.parquet(path)
    codes = spark.read.parquet(path)
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    written = ",".join(str(x) for book in books for x in book.ravel().tolist())
    code = F.array_join(F.transform("code", lambda x: F.lower(F.lpad(F.hex(x), 2, "0"))), "")
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(hashlib.sha256(written.encode()).hexdigest()).alias("codebooks_sha256"))
