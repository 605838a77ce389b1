"""Corpus jobs over a folder of tables, each reporting its operator's result in checkable form."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from deskpulse.llm import archives, decontaminate, forest, licenses, near_duplicates, packing, personal_data, quality, repeated_lines, suffix_tree, token_files
from deskpulse.session import new_work_dir


def vocabulary() -> str:
    """The byte-level vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's pieces in packed sequences of at most 1024 tokens, with a checksum of their ids."""
    packed = packing.pack_documents(_table(spark, base_dir, "documents"), vocabulary(), capacity=1024, end_id=2)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "sequence_id", "offset")


def stored_token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document as read back from token files: its first token's place, its length and a checksum of its ids."""
    stored = token_files.token_store(_table(spark, base_dir, "documents"), vocabulary(), end_id=0)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's group of near copies (3-word shingles, 85 per cent shared) and whether it represents it."""
    return near_duplicates.near_duplicates(_table(spark, base_dir, "documents"), size=3, percent=85)


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's personal data: counts by kind, a digest of the four numbered kinds, and all spans."""
    found = personal_data.personal_data(_table(spark, base_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s.kind.isin("email", "ip", "card", "phone"))
    return found.select("doc_id", *map(count, ("email", "ip", "card", "phone")), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def quality_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's quality score from a model fitted on two thirds of the labels; the other third is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = _table(spark, base_dir, "labels").where(~held_out)
    scored = quality.quality_scores(_table(spark, base_dir, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's licence phrases and notices, summed up for each document."""
    found = licenses.license_places(_table(spark, base_dir, "documents"))
    exact = F.filter("places", lambda p: p.exact_phrase)
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(places.label)), ",")
    return found.select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"), F.array_min(exact.word).alias("first_word"), F.array_max(exact.word).alias("last_word"),
        labels(exact).alias("base_labels"), labels(F.col("places")).alias("labels"), F.coalesce(F.array_max("places.score"), F.lit(0.0)).alias("score"),
    )


def text_log_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's log-probability by models of nine tenths of the documents; the other tenth is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scored = suffix_tree.text_scores(_table(spark, base_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page as read back from new WARC archives: its payload's size and digest, and what a revisit refers to."""
    manifest = archives.write_archives(_table(spark, base_dir, "pages"), new_work_dir(spark, "archives"))
    read = archives.read_archives(manifest, with_html=False)
    return read.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest other vectors found for every hundredth vector."""
    return forest.nearest(_table(spark, base_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every benchmark passage that a document contains, with its place and similarity."""
    return decontaminate.benchmark_passages(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's lines, how many of them an earlier document holds, and a digest of the text without these."""
    shorter = repeated_lines.without_repeated_lines(_table(spark, base_dir, "documents"))
    return shorter.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
