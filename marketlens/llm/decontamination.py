"""Remove benchmark passages with a suffix automaton of the benchmark's items.

The automaton accepts exactly the word sequences that occur in an item.  Texts
stream through it; after each word it knows the longest item passage that ends
there.  Passages that reach the window length (or are a whole shorter item) are
hits, and a document that they cover too far is contaminated.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.words import NORMALISED, Texts, Words, find_words, text_chunks

WINDOW = 13
#: Benchmark words in one automaton, about 100 MB; a larger benchmark takes several passes.
AUTOMATON_WORDS = 200_000


class ItemAutomaton:
    """A generalised suffix automaton over the word hashes of many items."""

    def __init__(self, items: list[tuple[str, np.ndarray]], window: int = WINDOW) -> None:
        self.window = window
        self.names = [name for name, _ in items]
        self.vocabulary = np.unique(np.concatenate([np.empty(0, np.uint64), *(words for _, words in items)]))
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.owners: dict[int, set[int]] = defaultdict(set)
        self.short: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.shortest = window
        pairs = [np.empty(0, np.uint64)]
        for item, (_, hashes) in enumerate(items):
            if not len(hashes):
                continue
            words = np.searchsorted(self.vocabulary, hashes)
            pairs.append(self._pairs(words))
            self.shortest = min(self.shortest, len(words))
            state = 0
            for word in words.tolist():
                state = self._extend(state, word)
                self.owners[state].add(item)
        self.bigrams = np.unique(np.concatenate(pairs))
        for item, (_, hashes) in enumerate(items):
            if 0 < len(hashes) < window:
                state = 0
                for word in np.searchsorted(self.vocabulary, hashes).tolist():
                    state = self.next[state][word]
                self.short[state].append((len(hashes), item))
        self.children: dict[int, list[int]] = defaultdict(list)
        for state, parent in enumerate(self.link):
            self.children[parent].append(state)
        self._seen = np.zeros(1 << 16, bool)
        self._seen[self.vocabulary & np.uint64(0xFFFF)] = True
        self._holders: dict[int, frozenset[int]] = {}

    def _pairs(self, words: np.ndarray) -> np.ndarray:
        return words[:-1].astype(np.uint64) * np.uint64(len(self.vocabulary)) + words[1:].astype(np.uint64)

    def _extend(self, last: int, word: int) -> int:
        """Append a word after state ``last``; returns the state of the longer passage."""
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._add({}, self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last < 0:
            self.link[new] = 0
        else:
            known = self.next[last][word]
            exact = self.length[known] == self.length[last] + 1
            self.link[new] = known if exact else self._split(last, word, known)
        return new

    def _add(self, moves: dict[int, int], length: int) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(-1)
        return len(self.length) - 1

    def _split(self, last: int, word: int, known: int) -> int:
        """Give the shorter passages of ``known`` a state of their own."""
        copy = self._add(dict(self.next[known]), self.length[last] + 1)
        self.link[copy], self.link[known] = self.link[known], copy
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def holders(self, state: int) -> frozenset[int]:
        """Items in which the passages of ``state`` occur."""
        if state not in self._holders:
            found, todo = set(), [state]
            while todo:
                at = todo.pop()
                found |= self.owners.get(at, set())
                todo += self.children.get(at, [])
            self._holders[state] = frozenset(found)
        return self._holders[state]

    def stretches(self, words: Words) -> tuple[np.ndarray, Iterator[tuple[int, int]]]:
        """Word numbers, and the stretches long enough for a hit whose every word pair is in an item.

        No item passage of two or more words crosses the end of a stretch, so the
        automaton need not read the rest of the text.
        """
        ids = np.full(len(words.hashes), -1, np.int64)
        at = np.flatnonzero(self._seen[words.hashes & np.uint64(0xFFFF)])
        place = np.minimum(np.searchsorted(self.vocabulary, words.hashes[at]), len(self.vocabulary) - 1)
        same = self.vocabulary[place] == words.hashes[at]
        ids[at[same]] = place[same]
        joined = (ids[:-1] >= 0) & (ids[1:] >= 0)
        cuts = words.bounds[1:-1]
        joined[cuts[(cuts > 0) & (cuts < len(ids))] - 1] = False
        at = np.flatnonzero(joined)
        pairs = ids[at].astype(np.uint64) * np.uint64(len(self.vocabulary)) + ids[at + 1].astype(np.uint64)
        joined[at] = np.isin(pairs, self.bigrams)
        starts = np.flatnonzero((ids >= 0) & ~np.concatenate([[False], joined]))
        ends = np.flatnonzero((ids >= 0) & ~np.concatenate([joined, [False]])) + 1
        long = ends - starts >= self.shortest
        return ids, zip(starts[long].tolist(), ends[long].tolist())

    def hits(self, words: Words) -> tuple[np.ndarray, list[tuple[int, int]]]:
        """Which words lie in a hit, and (last word, item) for every item hit."""
        hit = np.zeros(len(words.hashes), bool)
        found: set[tuple[int, int]] = set()
        if not len(self.vocabulary) or not len(hit):
            return hit, []
        ids, stretches = self.stretches(words)
        for start, end in stretches:
            state = matched = 0
            for i, word in enumerate(ids[start:end].tolist(), start):
                while state and word not in self.next[state]:
                    state = self.link[state]
                    matched = self.length[state]
                state = self.next[state].get(word, 0)
                matched = matched + 1 if state else 0
                at = state
                while at > 0:
                    for size, item in self.short.get(at, ()):
                        if size <= matched:
                            hit[i + 1 - size : i + 1] = True
                            found.add((i, item))
                    above = self.link[at]
                    if matched >= self.window and self.length[above] < self.window <= self.length[at]:
                        hit[i + 1 - self.window : i + 1] = True
                        found.update((i, item) for item in self.holders(at))
                    at = above if self.short or self.length[above] >= self.window else 0
        return hit, sorted(found)


def _item_words(text: str | None) -> np.ndarray:
    data = np.frombuffer((text or "").encode(), np.uint8)
    return find_words(Texts(0, data, np.array([0, len(data)])), NORMALISED).hashes


def build_automata(benchmark: DataFrame, window: int = WINDOW, max_words: int = AUTOMATON_WORDS) -> Iterator[ItemAutomaton]:
    """Automata that together hold every item, each of about ``max_words`` words.

    Items come to the driver one automaton at a time.  An item without words has
    no windows; a NULL ``item_id`` reads as an empty name.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    shards = max(1, math.ceil(total / 4 / max_words))
    for shard in range(shards):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)) == shard).collect()
        yield ItemAutomaton([(r["item_id"], _item_words(r["text"])) for r in sorted(rows, key=lambda r: (r[0], r[1] or ""))], window)


_HITS = "doc_id long, text_key long, n_words long, hits array<int>, item_ids array<string>"


def _match(packed):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = cloudpickle.loads(packed.value)
        for batch in batches:
            for texts in text_chunks(batch.column("text")):
                words = find_words(texts, NORMALISED)
                hit, found = automaton.hits(words)
                items: list[set[str]] = [set() for _ in range(texts.rows)]
                for row, (_, item) in zip(np.searchsorted(words.bounds, [i for i, _ in found], side="right") - 1, found):
                    items[row].add(automaton.names[item])
                at = np.flatnonzero(hit)
                rows = np.searchsorted(words.bounds, at, side="right") - 1
                offsets = np.searchsorted(rows, np.arange(texts.rows + 1)).astype(np.int32)
                keys = batch.select(["doc_id", "text_key"]).slice(texts.first_row, texts.rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        *keys.columns,
                        pa.array(np.diff(words.bounds)),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array((at - words.bounds[rows]).astype(np.int32))),
                        pa.array([sorted(x) for x in items], pa.list_(pa.string())),
                    ],
                    names=["doc_id", "text_key", "n_words", "hits", "item_ids"],
                )

    return run


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, max_words: int = AUTOMATON_WORDS) -> DataFrame:
    """Per document: ``n_words``, ``hits`` (places of the words inside item windows) and ``item_ids``.

    ``text_key`` tells apart different texts that share a ``doc_id``.

    A window is ``window`` consecutive words of an item, or a whole shorter item.
    One row comes back per input row; empty and NULL texts have no words.  Each
    automaton takes one pass over the texts and is broadcast within its size bound.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    passes = [
        rows.mapInArrow(_match(spark.sparkContext.broadcast(cloudpickle.dumps(automaton))), _HITS)
        for automaton in build_automata(benchmark, window, max_words)
    ]
    if len(passes) > 1:
        merged = reduce(DataFrame.union, passes).groupBy("doc_id", "text_key", "n_words").agg(
            F.array_distinct(F.flatten(F.collect_list("hits"))).alias("hits"),
            F.array_distinct(F.flatten(F.collect_list("item_ids"))).alias("item_ids"),
            (F.count("*") / len(passes)).cast("int").alias("rows"),
        )
        # Repeated rows were merged above and are repeated again here.
        return merged.withColumn("row", F.explode(F.sequence(F.lit(1), "rows"))).drop("rows", "row")
    return passes[0]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the words named in the last column from ``text``, each with the separators behind it."""
    for batch in batches:
        texts, place = [], batch.schema.names.index("text")
        for text, hits in zip(batch.column(place).to_pylist(), batch.columns[-1].to_pylist()):
            if hits:
                data = np.frombuffer(text.encode(), np.uint8)
                words = find_words(Texts(0, data, np.array([0, len(data)])), NORMALISED)
                keep = np.ones(len(data), bool)
                stops = np.append(words.starts[1:], len(data))
                for i in hits:
                    keep[words.starts[i] : stops[i]] = False
                text = data[keep].tobytes().decode()
            texts.append(text)
        fields = list(batch.schema)[:-1]
        columns = [*batch.columns[:-1]]
        columns[place] = pa.array(texts, fields[place].type)
        yield pa.RecordBatch.from_arrays(columns, schema=pa.schema(fields))


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, max_share: float = 0.05) -> DataFrame:
    """``docs`` without contaminated documents, and without the passages in the others.

    A document goes when hits cover at least ``max_share`` of its words; from the
    rest, only the hit words are cut.  Clean documents are unchanged.
    """
    # Equal texts have equal hits, so the text alone finds them, whatever the ``doc_id``.
    hits = find_passages(docs, benchmark, window).filter(F.size("hits") > 0).drop("doc_id").dropDuplicates(["text_key"])
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("text_key"))
    marked = rows.join(hits, "text_key", "left").filter(
        F.col("hits").isNull() | (F.size("hits") < max_share * F.col("n_words"))
    )
    marks = "hits" + "_" * max(map(len, docs.columns))  # a name that no column of the documents has
    return marked.select("doc.*", F.col("hits").alias(marks)).mapInArrow(_cut, docs.schema)
