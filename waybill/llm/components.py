"""Distributed connected components for graphs that need not fit on a single machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.operators.joins import join_lookup
from waybill.sources.folders import ScratchDir


def find_connected_components(edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two node columns. In each iteration, a node picks its smallest neighbor as its
    parent, redirects its parent edge to the grandparent, and moves its other edges to the parent
    (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components", 2019). Path
    lengths halve until every component is a star. Each iteration is checkpointed to ``scratch``,
    and the skewed join on a star's center is split across tasks.
    """
    edges = _canonicalize_edges(edges, *map(F.col, edges.columns))
    while True:
        edges = scratch.pin(edges)
        children = scratch.pin(_find_child_nodes(edges))
        if children.filter("degree > 1").isEmpty():
            return children.select("node", F.col("parent").alias("root"))
        for endpoint in ("high", "low"):
            parents = children.select(
                F.col("node").alias(endpoint), F.col("parent").alias(f"{endpoint}_up")
            )
            edges = join_lookup(edges, parents, [endpoint], "left", store=None)
        high = F.when(F.col("low") == F.col("high_up"), F.col("high")).otherwise(
            F.col("high_up")
        )
        edges = _canonicalize_edges(edges, high, F.coalesce("low_up", "low"))


def _canonicalize_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = edges.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    return endpoints.filter("high <> low").distinct()


def _find_child_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes that have a smaller neighbor, with the smallest as ``parent``, and their degree."""
    endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
    nodes = endpoints.groupBy("node").agg(
        F.min("low").alias("parent"), F.count("*").alias("degree")
    )
    return nodes.filter("parent < node")


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run task-local union-find on index pairs in place. ``roots`` holds each set's minimum index."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
