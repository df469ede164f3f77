"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Links that one task holds.
LINKS_A_TASK = 1 << 20


def smallest_reached(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All nodes of the links between ``a`` and ``b``, and the smallest node that the
    links connect each of them to."""
    nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = place[: len(a)], place[len(a) :]
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return nodes, nodes[root]


def _reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One link for each node in place of a task's links; they connect the same nodes."""
    a, b = np.zeros(0, np.int64), np.zeros(0, np.int64)
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        held.append((batch["a"].to_numpy(), batch["b"].to_numpy()))
        if sum(len(new) for new, _ in held) > LINKS_A_TASK:
            b, a = smallest_reached(*map(np.concatenate, zip((a, b), *held)))
            held.clear()
    if held or len(a):
        b, a = smallest_reached(*map(np.concatenate, zip((a, b), *held)))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def components(links: DataFrame, links_a_task: int = LINKS_A_TASK) -> DataFrame:
    """``node`` and ``component``, the smallest node that links reach, for every
    node of ``links`` (columns ``a`` and ``b``, bigint).

    Every task first reduces its links to one for each node. If more are left than
    one task should hold, each round takes the smallest label among a node's
    neighbours and then the label of that label, so that long chains halve. Rounds go
    on until no label changes, and each is written to the checkpoint folder.
    """
    links = links.select("a", "b").mapInArrow(_reduced, "a bigint, b bigint").checkpoint()
    tasks = 1 + links.count() // links_a_task
    links = links.coalesce(tasks).mapInArrow(_reduced, "a bigint, b bigint")
    if tasks == 1:
        return links.select(F.col("b").alias("node"), F.col("a").alias("component")).checkpoint()
    both = links.union(links.select("b", "a")).distinct().coalesce(tasks).checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).coalesce(tasks).checkpoint()
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, F.col("a") == F.col("node")).select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("component")
        )
        above = labels.select(F.col("node").alias("at"), F.col("component").alias("further"))
        labels = (
            lower.join(above, F.col("component") == F.col("at"))
            .select("node", "before", F.least("component", "further").alias("component"))
            .coalesce(tasks)
            .checkpoint()
        )
        if labels.filter("component < before").isEmpty():
            return labels.select("node", "component")
        labels = labels.select("node", "component")
