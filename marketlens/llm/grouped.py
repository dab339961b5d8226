"""Whole groups of rows inside Arrow tasks, and components of graphs."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.stored import stored


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows sorted by ``key``, in tables that never part a group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1], side="left"))
        if cut or (held and held[-1].column(key)[-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def map_groups(df: DataFrame, key: str, function: Callable[[pa.Table], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Apply ``function`` to tables of many small groups at once; a call per group would cost more than the work."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, key):
            if table.num_rows:
                yield from function(table)

    return df.repartition(key).sortWithinPartitions(key).mapInArrow(run, schema)


def components(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest member of each vertex's component, for edges ``a``-``b`` among ``count`` vertices."""
    label = np.arange(count)
    while len(a):
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        while (new[new] != new).any():
            new = new[new]
        label = new[label]
        open_edges = label[a] != label[b]
        a, b = a[open_edges], b[open_edges]
    return label


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and the smallest node of its component, for all nodes of ``edges(a, b)``.

    Each step links the neighbours of every node to the smallest one near it, first
    the larger neighbours and then the smaller, until only stars are left.  Minima
    are partial aggregates, so a node with very many neighbours is no burden.
    """

    def towards_smallest(links: DataFrame, larger: bool) -> DataFrame:
        near = links.select("a", "b")
        if larger:
            near = near.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = near.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        moved = near.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"), F.col("a").alias("centre"))
        if larger:
            moved = moved.filter("a > centre")
        else:
            moved = moved.union(least.select("a", F.col("least").alias("b"), F.col("a").alias("centre")))
        return moved.filter("a > b").select("a", "b").distinct()

    links = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, state = stored(links, "links"), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
        links = stored(towards_smallest(towards_smallest(links, True), False), "links")
    roots = links.select(F.col("b").alias("node"), "b").distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.withColumnRenamed("b", "component"))
