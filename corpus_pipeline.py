"""Prepare a corpus for training: each stage works on all that the one before has kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm import language, mixing, pieces, queries, secrets, simhash
from rollcall.sources.snapshots import snapshot


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language can be told."""
    return language.keep_identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by marks, which tell live ones from examples. All documents stay."""
    return secrets.redact(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in an order whose every prefix is close to the target weights. All documents stay."""
    return mixing.in_mixed_order(docs, queries.WEIGHTS)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts for training, each with its slot and place in the mix.

    Written tables are not read back in the order of their rows: read by slot, then place, to follow the mix.
    Documents whose source has no weight have no slot and come last.
    """
    placed = mixing.mix_sources(docs, queries.WEIGHTS, keep=["text"])
    return pieces.encode(placed, queries.piece_model(), "slot", "place")


STAGES = [
    ("language ID", identify_languages),
    ("SimHash near-dedup", drop_near_duplicates),
    ("secret scans", redact_secrets),
    ("mixing sources to target weights", mix_to_weights),
    ("SentencePiece encoding and decoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written, and read again by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = snapshot(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
