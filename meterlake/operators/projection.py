"""Projection helpers that avoid re-evaluating expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Like `withColumn`, but evaluate `expr` once per row regardless of downstream filters.

    Predicate pushdown inlines a projected expression into each filter condition, so a string would
    be parsed again for every rule that references the parsed value. Spark does not push down
    filters on the output of a generator such as `explode`.
    """
    return df.withColumn(name, explode(array(expr)))
