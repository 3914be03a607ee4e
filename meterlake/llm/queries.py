"""Queries that run each operator with production parameters on a data directory's full tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit

from meterlake.llm.embedding_dedup import find_near_duplicate_vectors
from meterlake.llm.jaccard_join import find_near_duplicate_texts
from meterlake.llm.language_id import fit_language_models, identify_languages
from meterlake.llm.mixing import MixConfig, mix_sources
from meterlake.llm.packing import pack_documents
from meterlake.llm.sharding import assign_shards
from meterlake.llm.token_counts import length_histogram
from meterlake.llm.tokenizing import Encoder
from meterlake.llm.toxicity import fit_toxicity_model, score_toxicity
from meterlake.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from meterlake.session import create_small_df
from meterlake.sources.tables import read_table

# URL filter rules as (host, path, verdict).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def cycling_weights(sources: Sequence[str | None]) -> list[int]:
    """Return one weight per source, cycling through 1, 2 and 3."""
    return [1 + position % 3 for position in range(len(sources))]


def build_piece_manifest(pieces: DataFrame) -> DataFrame:
    """Replace the token ids of each packed piece with a CRC32 checksum."""
    return pieces.select(
        *["doc_id", "start", "length"],
        crc32("ids").alias("ids_crc32"),
        *["doc_tokens", "sequence_id", "offset", "copy"],
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds == fold).alias("held_out")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links (cosine similarity >= 0.9) and cluster."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), 0.9)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the `held_out` third from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    predictions = identify_languages(
        documents, fit_language_models(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out, "lang_pred", "score", "bits_per_char", "rejected"
    )


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the histogram of token counts, with totals, quantiles and truncated totals."""
    return length_histogram(
        read_table(spark, data_dir, "documents"), Encoder.word_bpe()
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of nearly equal byte size, co-locating identical texts.

    Sharding is by size rather than by key, so `grown_shard` cannot be precomputed and is null.
    """
    return assign_shards(read_table(spark, data_dir, "documents"), 16).select(
        *["doc_id", "size", "text_crc32"],
        lit("bytes").alias("law"),
        *["shard", "slot"],
        lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the labels of the `held_out` fifth from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    model = fit_toxicity_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(documents, model).select(
        "doc_id", held_out, "score", "predicted"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return the piece manifest."""
    documents = read_table(spark, data_dir, "documents")
    return build_piece_manifest(
        pack_documents(documents, Encoder.word_bpe(), 4096, 2, topic="lang")
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate link count (Jaccard similarity >= 0.75) and cluster."""
    clusters = find_near_duplicate_texts(
        read_table(spark, data_dir, "documents"), percent=75, words=5
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links", "kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document, with source weights cycling 1, 2, 3."""
    mixed = mix_sources(
        read_table(spark, data_dir, "documents"), MixConfig(cycling_weights)
    )
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page with its matching URL rule. Unmatched pages are allowed."""
    rules = create_small_df(
        spark, URL_RULES, {"host": "string", "path": "string", "verdict": "string"}
    )
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules)
