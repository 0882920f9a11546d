"""The operators applied to a folder of tables, each with its production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basinrisk.llm import (exact_dedup, html_text, language_id, mixing, near_dedup, packing, phrases,
                           quality, repeated_text, sharding, token_files)
from basinrisk.llm.tokens import tokenizer_path

SHARDS = 40
SEQUENCE_TOKENS = 2048
PACK_TOKENIZER = "word_bpe_49k.json"
FILE_TOKENIZER = "byte_bpe_50k.json"
SHINGLE_WORDS = 4
PASSAGE_BYTES = 100
RADIUS_BITS = 4


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(parts: int) -> Column:
    """Whether a document is kept back from learning: one in ``parts``, by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == 0


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place in it for every document, and its shard if there were one more."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"))
    placed = sharding.assign_shards(docs, "doc_id", SHARDS)
    return placed.withColumn("grown_shard", sharding.shard_of(F.col("doc_id"), SHARDS + 1))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and group of near copies of every document."""
    groups = near_dedup.near_duplicate_groups(_table(spark, data_dir, "documents"), SHINGLE_WORDS, RADIUS_BITS)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = html_text.extract_text(_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of them."""
    docs = _table(spark, data_dir, "documents")
    model = language_id.train(docs.where(~held_out(5)))
    return (language_id.identify(docs.select("doc_id", "text"), model)
            .withColumn("held_out", held_out(5)).drop("text"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of equal texts of every document; the largest id of each stays."""
    return exact_dedup.duplicate_groups(_table(spark, data_dir, "documents"), keep="max")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences."""
    pieces = packing.token_pieces(_table(spark, data_dir, "documents"), tokenizer_path(PACK_TOKENIZER), SEQUENCE_TOKENS)
    return (packing.pack(pieces, SEQUENCE_TOKENS)
            .select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"))


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to files and report what the files hold."""
    path = token_files.new_token_path(spark)
    token_files.write_token_files(_table(spark, data_dir, "documents"), path, tokenizer_path(FILE_TOKENIZER))
    return (token_files.read_token_files(spark, path)
            .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes of every document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", "text")
    taken = mixing.copies_to_take(docs, mixing.word_count(F.col("text")), mixing.cyclic_weights(1, 2, 3))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                        "source", "copies")


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether it passes all rules."""
    judged = quality.judge(_table(spark, data_dir, "documents").select("doc_id", "text"))
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (judged.withColumn("base_failed", base_failed)
            .withColumn("kept", ~F.col("base_failed") & F.col("failed_rule").isNull()).drop("text"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest word collocations of every language."""
    return phrases.collocations(_table(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that occur earlier."""
    kept = repeated_text.remove_repeats(_table(spark, data_dir, "documents"), PASSAGE_BYTES)
    return kept.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))
