"""Cluster near duplicates from the edges of a similarity join, without materializing all pairs.

The join compares one representative per group of exact duplicates, in tiles of bounded size. Each
tile emits a neighbor count and a spanning edge per matched node; this module merges them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least, lit, when

from meterlake.operators.joins import salted_left_join
from meterlake.workspace import interim_tables, materialize

EDGE_SUMMARY_SCHEMA = "digest binary, id long, links long, root long"


class EdgeAggregator:
    """Aggregates one tile's edges using union-find. Nodes have `digest`, `id` and `copies`."""

    def __init__(self, members: pa.Table) -> None:
        self._members = members.select(["digest", "id"])
        self._copies = members["copies"].to_numpy()
        self._links = np.zeros(len(members), np.int64)
        self._roots = np.arange(len(members))

    def add(self, src: np.ndarray, dst: np.ndarray) -> None:
        """Add an undirected edge between the nodes at indices `src[i]` and `dst[i]`, for each i."""
        np.add.at(self._links, src, self._copies[dst])
        np.add.at(self._links, dst, self._copies[src])
        while (unmerged := self._roots[src] != self._roots[dst]).any():
            src = self._roots[src[unmerged]]
            dst = self._roots[dst[unmerged]]
            np.minimum.at(self._roots, np.maximum(src, dst), np.minimum(src, dst))
            while ((grandparents := self._roots[self._roots]) != self._roots).any():
                self._roots = grandparents

    def table(self) -> pa.Table:
        """Return each matched node's neighbor count and the minimum id reachable in the tile."""
        ids = self._members["id"].to_numpy()
        min_ids = ids.copy()
        np.minimum.at(min_ids, self._roots, ids)
        return (
            self._members.append_column("links", pa.array(self._links))
            .append_column("root", pa.array(min_ids[self._roots]))
            .filter(self._links > 0)
        )


def _orient_edge(src: Column | str, dst: Column | str) -> list[Column]:
    return [greatest(src, dst).alias("node"), least(src, dst).alias("target")]


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return `id` and `component_id` (the minimum reachable id) for a two-column edge list.

    The minimum id of each component is omitted. Each iteration points every node at its grandparent
    and rewires its other edges to the parents, so the edge count never grows and a chain converges
    in O(log n) iterations. Both joins read materialized tables, which lets adaptive query execution
    split the skewed partitions of high-degree nodes across many tasks.
    """
    not_self_loop = col("node") != col("target")
    is_parent_edge = col("target") == col("parent")
    new_src = when(is_parent_edge, col("node")).otherwise(col("parent"))
    new_dst = coalesce("above_target", "target")
    is_changed = ~is_parent_edge | isnotnull("above_target")

    with interim_tables(input_edges.sparkSession) as checkpoint:
        edges = checkpoint(
            input_edges.select(*_orient_edge(*input_edges.columns)).filter(
                not_self_loop
            )
        )
        while True:
            parents = checkpoint(
                edges.groupBy("node").agg(F.min("target").alias("parent"))
            )
            edges = checkpoint(
                edges.join(parents, "node")
                .join(parents.toDF("target", "above_target"), "target", "left")
                .select(*_orient_edge(new_src, new_dst), is_changed.alias("moved"))
                .filter(not_self_loop)
                .groupBy("node", "target")
                .agg(F.max("moved").alias("moved"))
            )
            if not edges.filter("moved").count():
                return materialize(
                    edges.select("node", "target").toDF("id", "component_id")
                )


def assign_duplicate_clusters(
    df: DataFrame, digest_groups: DataFrame, edge_summaries: DataFrame
) -> DataFrame:
    """Add `n_links`, `component_id` and `kept` to a materialized `df` of `id` and `digest`.

    `digest_groups` has one row per digest with its minimum `id` and its number of `copies`.
    `edge_summaries` is the materialized output of all tiles. Rows with a null digest never match.
    """
    clusters = (
        digest_groups.select("digest", "id", "copies")
        .join(
            edge_summaries.groupBy("digest").agg(F.sum("links").alias("links")),
            "digest",
            "left",
        )
        .withColumn("n_links", col("copies") - 1 + coalesce("links", lit(0)))
        .filter("n_links > 0")
        .join(connected_components(edge_summaries.select("id", "root")), "id", "left")
        .select(
            "digest", "n_links", coalesce("component_id", "id").alias("component_id")
        )
    )
    return (
        salted_left_join(df, clusters, "digest", spread_by="id")
        .drop("digest")
        .fillna({"n_links": 0})
        .withColumn("component_id", coalesce("component_id", "id"))
        .withColumn("kept", col("id").eqNullSafe(col("component_id")))
    )
