"""Exact token statistics from a histogram of encoded lengths.

The corpus is encoded once and only the document count per length is shuffled. Suffix sums over
that histogram give totals, quantiles and truncated totals for any context limit.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, when

from meterlake.llm.batches import apply_text_udf
from meterlake.llm.tokenizing import Encoder
from meterlake.operators.cumulative import with_running_totals
from meterlake.workspace import materialize


def length_histogram(documents: DataFrame, encoder: Encoder) -> DataFrame:
    """Return one row per distinct encoded length.

    n_tokens              length in tokens
    documents             number of rows with exactly this length
    documents_at_least    number of rows with at least this length
    tokens_at_least       total tokens in those rows
    truncated_tokens      total corpus tokens if every text were truncated to this length
    quantile              fraction of rows with at most this length
    total_documents, total_tokens

    Texts are encoded without truncation; null text has length 0. Duplicate rows are each counted.
    Only `text` is read. Empty input produces empty output.
    """
    length = apply_text_udf(
        lambda texts: pc.list_value_length(encoder.encode(texts)), "long"
    )
    histogram = materialize(
        documents.select(length.alias("n_tokens"))
        .groupBy("n_tokens")
        .agg(count("*").alias("documents"), F.sum("n_tokens").alias("tokens"))
        .withColumn("longest_first", -col("n_tokens"))
    )
    return with_running_totals(
        histogram, [], "longest_first", ["documents", "tokens"]
    ).selectExpr(
        "n_tokens",
        "documents",
        "running_documents AS documents_at_least",
        "running_tokens AS tokens_at_least",
        "total_tokens - running_tokens + n_tokens * running_documents AS truncated_tokens",
        "(total_documents - running_documents + documents) / total_documents AS quantile",
        "total_documents",
        "total_tokens",
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Compute `tokens_kept`, `tokens_lost` and `documents_cut` for each `context_limit`."""

    def suffix_sum(name: str, above: int) -> Column:
        return coalesce(F.max(when(col("n_tokens") > above, col(name))), lit(0))

    def compute_totals(limit: int) -> Column:
        truncated_count = suffix_sum("documents_at_least", limit)
        tokens_lost = suffix_sum("tokens_at_least", limit) - limit * truncated_count
        return struct(
            lit(limit).cast("long").alias("context_limit"),
            (suffix_sum("tokens_at_least", 0) - tokens_lost).alias("tokens_kept"),
            tokens_lost.alias("tokens_lost"),
            truncated_count.alias("documents_cut"),
        )

    return histogram.agg(array(*map(compute_totals, limits)).alias("answers")).select(
        inline("answers")
    )


def length_quantiles(histogram: DataFrame, levels: Sequence[float]) -> DataFrame:
    """Return the smallest `n_tokens` that reaches each quantile `level`, or null for empty input."""
    cumulative_count = (
        col("total_documents") - col("documents_at_least") + col("documents")
    )

    def compute_quantile(level: float) -> Column:
        fraction = Fraction(level).limit_denominator(1_000_000)
        is_reached = (
            cumulative_count * fraction.denominator
            >= col("total_documents") * fraction.numerator
        )
        length = F.min(when(is_reached, col("n_tokens")))
        return struct(lit(float(level)).alias("level"), length.alias("n_tokens"))

    return histogram.agg(array(*map(compute_quantile, levels)).alias("answers")).select(
        inline("answers")
    )
