"""Turn raw documents into packed training sequences, one stage after the other.

Each stage takes the rows that the stage before it kept. Its result is written to
the shared folder and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinrisk.llm import exact_dedup, language_id, mixing, near_dedup, packing
from basinrisk.llm.queries import PACK_TOKENIZER, RADIUS_BITS, SEQUENCE_TOKENS, SHINGLE_WORDS, held_out
from basinrisk.llm.tokens import tokenizer_path
from basinrisk.session import checkpoint_dir


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language."""
    model = language_id.train(docs.where(~held_out(5)))
    return language_id.drop_unknown(docs, model)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_duplicates(docs, keep="max")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_dedup.drop_near_duplicates(docs, SHINGLE_WORDS, RADIUS_BITS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin documents until sources stand in their target proportions."""
    return mixing.mix(docs, mixing.word_count(F.col("text")), mixing.cyclic_weights(1, 2, 3))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of all documents, repeats included, into training sequences."""
    return packing.pack(packing.token_pieces(docs, tokenizer_path(PACK_TOKENIZER), SEQUENCE_TOKENS), SEQUENCE_TOKENS)


STAGES = [
    ("language ID", identify_languages),
    ("exact dedup", drop_exact_duplicates),
    ("SimHash near-dedup", drop_near_duplicates),
    ("mixing sources to target weights", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
