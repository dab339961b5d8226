"""Mine hard negatives with an inverted multi-index.

Vectors are dealt into blocks of bounded size.  In each block, two codebooks of half
vectors form the cells of an index.  For a query, the bound of a cell is the sum of two
half scores, each the codeword's score plus what its radius can add.  A heap visits the
cells by falling bound, and the search stops once no cell left can reach the rows that
are still wanted.  Results are therefore exact.

The first search finds the positives of every anchor; they set the score windows in
which the second search finds its negatives.  Queries meet all blocks in groups of
bounded size, and only each block's best rows leave a task.

Entries count as whole numbers, 256 to the unit, so scores have no rounding error.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.grouped import whole_groups
from marketlens.llm.stored import stored
from marketlens.llm.whitening import whole_vectors

#: Vectors in a block, and anchors that meet it at once.
BLOCK_ROWS = 10_000
ANCHOR_ROWS = 20_000
_ITERATIONS = 4
_MOST_PARTITIONS = 10_000


class HalfCodebook:
    """Codewords for one half of all vectors, the codeword of each, and the radius around each codeword."""

    def __init__(self, halves: np.ndarray, size: int) -> None:
        self.words = halves[np.linspace(0, len(halves) - 1, size).astype(int)]
        for _ in range(_ITERATIONS):
            self.code = self._nearest(halves)
            members = np.bincount(self.code, minlength=size)
            sums = np.zeros_like(self.words)
            np.add.at(sums, self.code, halves)
            self.words = np.where(members[:, None] > 0, sums / np.maximum(members, 1)[:, None], self.words)
        self.code = self._nearest(halves)
        self.radius = np.zeros(size)
        np.maximum.at(self.radius, self.code, np.linalg.norm(halves - self.words[self.code], axis=1))

    def _nearest(self, halves: np.ndarray) -> np.ndarray:
        return (halves @ self.words.T - (self.words**2).sum(axis=1) / 2).argmax(axis=1)

    def bounds(self, half: np.ndarray) -> np.ndarray:
        """No vector of a codeword scores higher against ``half`` than this."""
        return self.words @ half + self.radius * np.linalg.norm(half)


class MultiIndex:
    """An inverted multi-index over one block of vectors."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        self.cut, self.size = vectors.shape[1] // 2, math.ceil(len(vectors) ** 0.25)
        exact = vectors.astype(float)
        self.books = [HalfCodebook(half, self.size) for half in (exact[:, : self.cut], exact[:, self.cut :])]
        cell = self.books[0].code * self.size + self.books[1].code
        order = np.lexsort((ids, cell))
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.edges = np.searchsorted(cell[order], np.arange(self.size**2 + 1)).tolist()
        self.of_label = {label: self.labels == label for label in np.unique(labels).tolist()}
        self.none = np.zeros(len(ids), bool)

    def cells(self, query: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """Bound, first and last row of every cell that is not empty, by falling bound."""
        query = query.astype(float)
        bounds = [book.bounds(half) for book, half in zip(self.books, (query[: self.cut], query[self.cut :]))]
        orders = [np.argsort(-bound, kind="stable") for bound in bounds]
        (first, second), (codes, others) = ([b[o].tolist() for b, o in zip(bounds, orders)], [o.tolist() for o in orders])
        slack = 1e-9 * (np.abs(bounds[0]).max() + np.abs(bounds[1]).max()) + 1e-6
        # The next cell of each row of the grid waits in the heap; row i + 1 starts with the first cell of row i.
        waiting = [(-first[0] - second[0], 0, 0)]
        while waiting:
            bound, i, j = heapq.heappop(waiting)
            if j == 0 and i + 1 < self.size:
                heapq.heappush(waiting, (-first[i + 1] - second[0], i + 1, 0))
            if j + 1 < self.size:
                heapq.heappush(waiting, (-first[i] - second[j + 1], i, j + 1))
            cell = codes[i] * self.size + others[j]
            if self.edges[cell] < self.edges[cell + 1]:
                yield slack - bound, self.edges[cell], self.edges[cell + 1]

    def search(self, query: np.ndarray, usable: np.ndarray, windows: list[tuple[float, float]], count: int) -> list[np.ndarray]:
        """Per window of scores, the ``count`` best of the ``usable`` rows inside it; ties go to smaller ids."""
        scores = np.full(len(self.ids), -np.inf)
        seen, check = 0, 4
        cells = self.cells(query)
        following = next(cells, None)
        while following is not None:
            _, start, stop = following
            scores[start:stop] = self.vectors[start:stop] @ query
            seen, following = seen + 1, next(cells, None)
            if following is not None and seen == check:
                check *= 2
                if self._certain(scores[usable], windows, count, following[0]):
                    break
        found = []
        at = np.flatnonzero(usable & (scores >= min(low for low, _ in windows)))
        at = at[np.lexsort((self.ids[at], -scores[at]))]
        for low, high in windows:
            inside = (scores[at] <= high) & (scores[at] >= low)
            found.append(at[inside][:count])
        self.scores = scores
        return found

    @staticmethod
    def _certain(scores: np.ndarray, windows: list[tuple[float, float]], count: int, bound: float) -> bool:
        """Whether rows that score ``bound`` at most can no longer enter any window's best."""
        above = np.sort(scores[scores > bound])
        for low, high in windows:
            if low <= bound and np.searchsorted(above, high, side="right") < count:
                return False
        return True


def _number_type(vectors: np.ndarray, queries: np.ndarray) -> type:
    """The fastest type in which all scores are exact."""
    norms = [float(np.sqrt((x.astype(float) ** 2).sum(axis=1).max(initial=0))) for x in (vectors, queries)]
    product = norms[0] * norms[1]
    return np.float32 if product < 1 << 23 else np.float64 if product < 1 << 52 else object


def _search_blocks(schema_names: list[str], answer: Callable):
    """Search every group of one block's rows and the anchors that it meets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task"):
            tasks = table["task"].to_numpy()
            edges = np.flatnonzero(np.append(True, tasks[1:] != tasks[:-1])) if len(tasks) else []
            for start, stop in zip(edges, [*edges[1:], len(tasks)]):
                group = table.slice(start, stop - start)
                rows, anchors = group.filter(group["anchor"].is_null()), group.filter(group["anchor"].is_valid())
                if not len(rows) or not len(anchors):
                    continue
                dims = len(rows["x"][0])
                x, queries = (
                    t["x"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, dims) for t in (rows, anchors)
                )
                kind = _number_type(x, queries)
                index = MultiIndex(rows["id"].to_numpy(), rows["label"].to_numpy(), x.astype(kind))
                out = [row for i, query in enumerate(queries.astype(kind)) for row in answer(index, query, anchors, i)]
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*out)], names=schema_names)

    return run


def _meet(rows: DataFrame, anchors: DataFrame, blocks: int, groups: int, names: list[str], answer: Callable) -> DataFrame:
    """Let every anchor search every block; both sides of a meeting have a bounded size."""
    each = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    block, group = F.pmod(F.xxhash64("id", "label", "x"), F.lit(blocks)), F.pmod(F.hash("anchor"), F.lit(groups))
    searched = rows.select("*", block.alias("block"), each(groups).alias("group")).select(
        "id", "label", "x", F.lit(None).cast("long").alias("anchor"), F.expr("cast(null as array<long>)").alias("positives"), "block", "group"
    )
    asking = anchors.select("id", "label", "x", "anchor", "positives", each(blocks).alias("block"), group.alias("group"))
    both = searched.union(asking).withColumn("task", F.col("block") + F.col("group") * F.lit(blocks).cast("long"))
    partitions = min(blocks * groups, _MOST_PARTITIONS)
    both = both.repartitionById(partitions, (F.col("task") % partitions).cast("int")).sortWithinPartitions("task")
    return both.select("task", "id", "label", "x", "anchor", "positives").mapInArrow(
        _search_blocks(names, answer), ", ".join(f"{name} long" for name in names)
    )


def _best(found: DataFrame, keys: list[str], score: str, key: str, count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), key)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def mine(
    rows: DataFrame,
    is_anchor: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
) -> DataFrame:
    """The hard negatives of every anchor and each of its positives.

    The positives of an anchor are its best other rows of the same label, by inner
    product.  For each, the best rows of other labels follow whose score lies between the
    two percentages of ``window`` of the positive's score.  Ties go to the smaller ``key``.
    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows take no part if their label or vector is NULL or an entry is NULL or not finite.
    Repeated rows count once; rows that share a key but differ count apart, and are never
    each other's positives.  Shorter vectors count as filled up with zeros.
    """
    usable = rows.select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), whole_vectors(vector).alias("x"),
        F.coalesce(is_anchor, F.lit(False)).alias("asks"),
    ).filter("id is not null and label is not null and x is not null")
    usable = stored(usable.distinct(), "labelled-vectors")
    size = usable.agg(F.count("*").alias("rows"), F.count_if("asks").alias("anchors"), F.max(F.size("x")).alias("dims")).first()
    dims = max(size["dims"] or 0, 2)
    usable = usable.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(dims) - F.size("x"))))
    blocks, groups = (max(1, math.ceil(count / most)) for count, most in ((size["rows"], BLOCK_ROWS), (size["anchors"], ANCHOR_ROWS)))
    anchors = usable.filter("asks").withColumn("anchor", F.xxhash64("id", "label", "x"))

    def same_label(index: MultiIndex, query: np.ndarray, asking: pa.Table, i: int) -> Iterator[tuple]:
        anchor, own, label = (asking[name][i].as_py() for name in ("anchor", "id", "label"))
        others = index.of_label.get(label, index.none) & (index.ids != own)
        (found,) = index.search(query, others, [(-float("inf"), float("inf"))], positives)
        for at in found[np.isfinite(index.scores[found])]:
            yield anchor, own, int(index.ids[at]), int(index.scores[at])

    names = ["anchor", "anchor_id", "positive_id", "positive_score"]
    found = _meet(usable, anchors.withColumn("positives", F.expr("cast(null as array<long>)")), blocks, groups, names, same_label)
    pairs = stored(_best(found, ["anchor"], "positive_score", "positive_id", positives).drop("rank"), "positives")

    def other_labels(index: MultiIndex, query: np.ndarray, asking: pa.Table, i: int) -> Iterator[tuple]:
        anchor, own, label, scores = (asking[name][i].as_py() for name in ("anchor", "id", "label", "positives"))
        windows = [(-(-window[0] * score // 100), window[1] * score // 100) for score in scores]
        found = index.search(query, ~index.of_label.get(label, index.none), windows, negatives)
        for score, inside in zip(scores, found):
            for at in inside:
                yield anchor, score, int(index.ids[at]), int(index.scores[at])

    # A positive with a negative score has an empty window.
    scores = pairs.filter("positive_score >= 0").groupBy("anchor").agg(F.collect_set("positive_score").alias("positives"))
    names = ["anchor", "positive_score", "negative_id", "negative_score"]
    found = _meet(usable, anchors.join(scores, "anchor"), blocks, groups, names, other_labels)
    best = _best(found, ["anchor", "positive_score"], "negative_score", "negative_id", negatives)
    return pairs.join(best, ["anchor", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
