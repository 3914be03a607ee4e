"""Weighted PageRank (Page, Brin, Motwani and Winograd, 1999), iterated to its fixed point."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from meterlake.workspace import interim_tables, materialize

# So many steps run as one job, which shuffles the edges once and only scores after that.
ITERATIONS_PER_JOB = 8


def _run_iteration(
    shares: DataFrame, scores: DataFrame, base: float, damping: float
) -> DataFrame:
    """Each node's next `score`, and the one it had `before`."""
    sent = scores.selectExpr("node AS source", "score AS sent")
    return (
        shares.join(sent.hint("shuffle_hash"), "source")
        .groupBy(col("target").alias("node"))
        .agg(
            (base + damping * F.sum(col("sent") * col("share"))).alias("score"),
            F.max(when(col("source") == col("target"), col("sent"))).alias("before"),
        )
    )


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """One row per node: `node`, `out_weight`, `in_weight` and a `score`; the scores sum to 1.

    `edges` has the bigint columns `source`, `target` and a positive `weight`. A node passes its
    score on in proportion to those weights, or to all nodes alike if it has no edge out. Steps
    are repeated until they move the scores by less than `tolerance` in total.
    """
    with interim_tables(edges.sparkSession) as store:
        edges = store(edges.select("source", "target", "weight"))
        both_ends = (
            "stack(2, source, weight, 0L, target, 0L, weight) AS (node, sent, got)"
        )
        nodes = store(
            edges.selectExpr(both_ends)
            .groupBy("node")
            .agg(F.sum("sent").alias("out_weight"), F.sum("got").alias("in_weight"))
        )
        # An empty edge from each node to itself keeps the nodes that receive nothing.
        shares = store(
            edges.join(nodes, col("source") == col("node"))
            .selectExpr("source", "target", "weight / out_weight AS share")
            .union(nodes.selectExpr("node", "node", "0D"))
        )
        is_dead_end = col("out_weight") == 0
        node_count, dead_ends = nodes.select(count("*"), count_if(is_dead_end)).first()
        even = 1 / max(node_count, 1)
        ranked, stranded, moved = (
            nodes.withColumn("score", lit(even)),
            dead_ends * even,
            1.0,
        )

        while node_count and moved >= tolerance:
            # What dead ends pass on is spread evenly. Holding it fixed during a job therefore
            # changes only the scale of the scores, which is put right afterwards.
            scores = ranked
            for _ in range(ITERATIONS_PER_JOB):
                scores = _run_iteration(
                    shares, scores, (1 - damping + damping * stranded) * even, damping
                )
            ranked = store(nodes.join(scores, "node"))
            total, in_dead_ends, change = ranked.select(
                F.sum("score"),
                F.sum(when(is_dead_end, col("score")).otherwise(0)),
                F.sum(F.abs(col("score") - col("before"))),
            ).first()
            ranked = ranked.withColumn("score", col("score") / total).drop("before")
            stranded, moved = in_dead_ends / total, change / total
        return materialize(ranked)
