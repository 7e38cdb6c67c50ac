"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.llm.support.tasks import Columns, map_batches
from pricewright.support.folders import Scratch
from pricewright.support.joins import join_lookup

LINK_SCHEMA = "high long, low long"

_BATCHES_PER_CONTRACTION = 100


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Return (node, root) for every node in the (high, low) links. The root is the smallest node in its component.

    Each iteration contracts the links in each partition to stars, then moves every link towards the
    minimum neighbours of its endpoints, which halves path lengths. The number of links never grows,
    and the algorithm converges when every component is a star centred on its root.
    """
    while True:
        links = scratch.table(map_batches(links, _contract_batches, LINK_SCHEMA))
        nodes = scratch.table(_summarize_neighbourhoods(links))
        if nodes.filter(~F.col("is_settled")).isEmpty():
            return nodes.select("node", F.col("lowest").alias("root"))
        links = _relink_to_min_neighbours(links, nodes)


def contract_to_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal set of links with the same connectivity, from each node to the smallest in its component."""
    nodes, endpoint_indices = np.unique(
        np.concatenate((left, right)), return_inverse=True
    )
    left, right = np.split(endpoint_indices, 2)
    roots = np.arange(len(nodes))
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    is_leaf = roots != np.arange(len(nodes))
    return nodes[is_leaf], nodes[roots[is_leaf]]


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for group in itertools.batched(batches, _BATCHES_PER_CONTRACTION):
        links = pa.Table.from_batches(group)
        yield contract_to_stars(links["high"].to_numpy(), links["low"].to_numpy())


def _summarize_neighbourhoods(links: DataFrame) -> DataFrame:
    """Return each node's minimum neighbour (including itself), its degree, and whether it is a star centre or leaf."""
    bidirectional_links = links.select(
        F.stack(F.lit(2), "high", "low", "low", "high").alias("node", "neighbour")
    )
    min_neighbour = F.least(F.min("neighbour"), F.col("node"))
    return bidirectional_links.groupBy("node").agg(
        min_neighbour.alias("lowest"),
        F.count("*").alias("degree"),
        (
            (min_neighbour == F.col("node")) | (min_neighbour == F.max("neighbour"))
        ).alias("is_settled"),
    )


def _relink_to_min_neighbours(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Replace each link's endpoints with their minimum neighbours.

    A link from a node to its own minimum neighbour keeps that node and skips one hop (pointer jumping).
    """
    for endpoint in ("high", "low"):
        lookup = nodes.select(
            F.col("node").alias(endpoint),
            F.col("lowest").alias(f"below_{endpoint}"),
            "degree",
        )
        links = join_lookup(links, lookup, endpoint, "degree").drop("degree")
    new_endpoint = F.when(F.col("below_high") == F.col("low"), F.col("high")).otherwise(
        F.col("below_high")
    )
    return links.select(
        F.greatest(new_endpoint, "below_low").alias("high"),
        F.least(new_endpoint, "below_low").alias("low"),
    )
