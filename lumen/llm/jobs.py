"""Jobs that run the document operators over whole tables: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.llm import (
    decontamination, fill_middle, hard_negatives, html_text, line_dedup, packing, pii, quality_model, quality_rules, sharding, simhash,
    substring_dedup, warc,
)
from lumen.session import work_path
from lumen.sources.tables import read_table


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, all spans, and a digest of those that the rules confirm.

    Spans are written ``kind:start:end``, joined by commas, in order of kind and start.
    """
    found = pii.personal_data(read_table(spark, tables_dir, "documents"))
    base = F.filter("spans", lambda x: x["base"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")
    number = lambda kind: F.size(F.filter(base, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(number, pii.KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def widespread_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the lines that ten sites or more print: ``doc_id, lines_removed, text``."""
    docs = read_table(spark, tables_dir, "documents")
    return line_dedup.remove_widespread_lines(docs).select("doc_id", "lines_removed", "text")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality rules' verdict on every document, with the counts behind it."""
    found = quality_rules.document_quality(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard; no shard holds more than 32 MB of text, but for single longer documents."""
    return sharding.shards(read_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's learned quality: ``doc_id, held_out, score, predicted``.

    A fifth of the labels, by a checksum of the id, is held out from fitting.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "n_chars")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = quality_model.fit(docs, labels.where(~held_out))
    return quality_model.scored(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold passages of benchmark items, and which."""
    return decontamination.leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint in hex and the smallest doc_id of its near-duplicate group."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle=4, distance=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that an earlier one holds, as counts and a digest."""
    found = substring_dedup.remove_repeats(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every web page."""
    return html_text.page_texts(read_table(spark, tables_dir, "pages"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token pieces packed into sequences of 2,048 tokens."""
    return packing.pack(read_table(spark, tables_dir, "documents"))


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding and its five nearest rows of the same label.

    Every seventh label is moved on by one first, so that the labels hold some noise.
    """
    vectors = read_table(spark, tables_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(vectors.withColumn("label", label), F.col("vec_id") % 100 == 0)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as its record in a web archive tells it, after all were written and read back."""
    folder = work_path(spark, "warc", uuid.uuid4().hex)
    index = warc.write_archives(read_table(spark, tables_dir, "pages"), folder)
    return warc.read_records(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def fill_in_middle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is rearranged for fill-in-the-middle training, with digests of the output and of the text rebuilt from it."""
    return fill_middle.digests(read_table(spark, tables_dir, "documents"))
