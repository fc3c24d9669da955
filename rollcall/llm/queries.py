"""Corpus operators applied to the tables of one folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rollcall.llm import divergence, embeddings, language, mixing, perplexity, pieces, retrieval, secrets, simhash, substrings, suffixes, versions


#: Target shares by source: the first sources weigh more, and the last are rarely served.
WEIGHTS = {f"src{i}": 12 if i == 0 else 8 if i < 4 else 5 if i < 12 else 3 for i in range(20)}


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def repeated_word_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of each document without the 20-word sequences that the corpus has had before."""
    return substrings.remove_repeated_words(documents(spark, folder), keep_text=False)


def repeated_byte_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of each document without the 400-byte strings that occur elsewhere too."""
    return suffixes.remove_repeated_bytes(documents(spark, folder), keep_text=False)


def secrets_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document, judged by how many owners have each value."""
    return secrets.scan_secrets(documents(spark, folder))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document, and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(documents(spark, folder))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and group of each vector."""
    return embeddings.near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Place of each document in a mix of all sources by target weights."""
    return mixing.mix_sources(documents(spark, folder), WEIGHTS)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document, learned from those that aren't held out."""
    return language.identify_by_split(documents(spark, folder))


def piece_model(folder: str | None = None) -> pieces.PieceModel:
    """The 32,000-piece model in a folder of tokenizers, by default the one that TOKENIZER_DIR names."""
    return pieces.PieceModel.load(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document as pieces of a SentencePiece model."""
    return pieces.encode(documents(spark, folder), piece_model())


def version_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document, compared with an edited version and with the next document."""
    return versions.compare_versions(documents(spark, folder))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language diverge from each other, and by which terms from the language."""
    return divergence.compare_sources(documents(spark, folder))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that share most with each benchmark item, to see which items the corpus has leaked."""
    return retrieval.search(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document is to a language model of nine tenths of them."""
    return perplexity.score_by_split(documents(spark, folder))
