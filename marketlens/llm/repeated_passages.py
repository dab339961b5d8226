"""Remove passages that repeat across documents: seed and extend.

The seed of a passage of 13 words is its smallest five-word hash, a winnowed
anchor, so equal passages always have equal seeds.  Seeds meet in buckets.  There
the 64-bit hashes of the passages around them tell which are equal; fewer bits
would confuse different passages around a frequent seed.  The words of every matched passage go, except in the
document with the smallest ``doc_id``.

Passages travel packed: one row holds all seeds that many pieces of text send to a
bucket, so that rows stay few when both texts and buckets grow.  A passage that many documents of a piece share is settled there and
sent once, so the most frequent passage costs a bucket one entry per piece.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.words import find_words, row_sums, text_chunks, windows, within_rows

WINDOW = 13
SEED = 5
#: Words whose passages meet in one bucket, on average.
BUCKET_WORDS = 500_000
#: Passages that a task gathers before it sends them to the buckets.
HELD_PASSAGES = 3_000_000

_PACKED = "bucket int, docs binary, places binary, lengths binary, passages binary"
_U = np.uint64


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _place(tag: np.ndarray, start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``count`` passages from word ``start`` on, in the text with this tag, as one number."""
    return (tag.astype(np.int64) << 48) | (start.astype(np.int64) << 16) | count


def _runs(breaks: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of runs; ``breaks`` flags each run's first element."""
    starts = np.flatnonzero(breaks)
    lengths = np.diff(np.append(starts, len(breaks)))
    if len(lengths) and lengths.max() > longest:
        parts = -(-lengths // longest)
        first = np.repeat(np.cumsum(parts) - parts, parts)
        starts = np.repeat(starts, parts) + (np.arange(parts.sum()) - first) * longest
        lengths = np.diff(np.append(starts, len(breaks)))
    return starts, lengths


def _smallest_doc(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each element, the smallest document among those with an equal key."""
    order = np.argsort(keys)
    new = np.ones(len(keys), bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    smallest = np.minimum.reduceat(docs[order], np.flatnonzero(new))
    out = np.empty(len(keys), np.int64)
    out[order] = smallest[np.cumsum(new) - 1]
    return out


def _pack(buckets: int, held_passages: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            ids, tags = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "tag"))
            for texts in text_chunks(batch.column("text")):
                words = find_words(texts)
                count = len(words.hashes) - WINDOW + 1
                if count <= 0:
                    continue
                at = np.flatnonzero(within_rows(words.bounds, WINDOW, count))
                if not len(at):
                    continue
                passages = windows(words.hashes, WINDOW)[at]
                seeds = _sliding_min(windows(words.hashes, SEED), WINDOW - SEED + 1)[at]
                rows = np.searchsorted(words.bounds, at, side="right") - 1
                starts = at - words.bounds[rows]
                rows += texts.first_row
                docs, tag = ids[rows], tags[rows]
                repeated = docs > _smallest_doc(passages, docs)
                if repeated.any():
                    yield _settled(int(seeds[0] % _U(buckets)), docs, tag, starts, np.flatnonzero(repeated))
                held.append(_seeds(buckets, docs, tag, starts, seeds, passages, np.flatnonzero(~repeated)))
                if sum(len(h[-1]) for h in held) >= held_passages:
                    yield _deal(held)
                    held = []
        if held:
            yield _deal(held)

    return run


def _packed_rows(packed: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32(), *[pa.binary()] * 4]
    names = ["bucket", "docs", "places", "lengths", "passages"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*packed), kinds)], names=names)


def _settled(bucket: int, docs, tag, starts, at) -> pa.RecordBatch:
    """The passages ``at`` that an earlier document of the same piece has, too."""
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) != 1) | (np.diff(starts[at]) != 1)
    first, n = _runs(new, 0xFFFF)
    known = at[first]
    return _packed_rows([(bucket, docs[known].tobytes(), _place(tag[known], starts[known], n).tobytes(), None, None)])


def _seeds(buckets: int, docs, tag, starts, seeds, passages, at) -> tuple[np.ndarray, ...]:
    """Bucket, document, place and number of passages of every seed, and all passages ``at``."""
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) != 1) | (np.diff(starts[at]) != 1) | (seeds[at][1:] != seeds[at][:-1])
    first, n = _runs(new, 0xFF)
    head = at[first]
    places = _place(tag[head], starts[head], np.zeros(len(head), np.int64)) >> 16
    return (seeds[head] % _U(buckets)).astype(np.int32), docs[head], places, n.astype(np.uint8), passages[at]


def _deal(held: list[tuple]) -> pa.RecordBatch:
    """One row for each bucket that the held seeds reach."""
    bucket, docs, places, n, passages = (np.concatenate(c) for c in zip(*held))
    order = np.argsort(bucket, kind="stable")
    first = np.cumsum(n, dtype=np.int64) - n
    bucket, docs, places, n = bucket[order], docs[order], places[order], n[order]
    # Passages follow their seeds into bucket order.
    ends = np.append(0, np.cumsum(n, dtype=np.int64))
    passages = passages[np.repeat(first[order] - ends[:-1], n) + np.arange(len(passages))]
    edges = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(bucket) else np.empty(0, int)
    packed = [
        (int(bucket[a]), docs[a:b].tobytes(), places[a:b].tobytes(), n[a:b].tobytes(), passages[ends[a] : ends[b]].tobytes())
        for a, b in zip(edges, np.append(edges[1:], len(bucket)))
    ]
    return _packed_rows(packed)


def _join(column: pa.ChunkedArray, kind) -> np.ndarray:
    return np.frombuffer(b"".join(x for x in column.to_pylist() if x), kind)


def _match(bucket: pa.Table) -> pa.Table:
    """Passages of one bucket that also start in a document with a smaller id."""
    settled = bucket.filter(bucket["lengths"].is_null())
    docs, places = [_join(settled["docs"], np.int64)], [_join(settled["places"], np.int64)]
    open_rows = bucket.filter(bucket["lengths"].is_valid())
    if len(open_rows):
        n = _join(open_rows["lengths"], np.uint8).astype(np.int64)
        doc = np.repeat(_join(open_rows["docs"], np.int64), n)
        keys = _join(open_rows["passages"], _U)
        inner = np.arange(len(keys)) - np.repeat(np.cumsum(n) - n, n)
        at = np.flatnonzero(doc > _smallest_doc(keys, doc))
        if len(at):
            place = np.repeat(_join(open_rows["places"], np.int64), n)[at] + inner[at]
            new = np.ones(len(at), bool)
            new[1:] = (np.diff(at) != 1) | (np.diff(place) != 1) | (np.diff(doc[at]) != 0)
            first, length = _runs(new, 0xFFFF)
            docs.append(doc[at[first]])
            places.append((place[first] << 16) | length)
    return pa.table({"doc_id": np.concatenate(docs), "place": np.concatenate(places)})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tags = batch.column("tag").to_numpy(zero_copy_only=False)
        for texts in text_chunks(batch.column("text")):
            words = find_words(texts)
            rows = slice(texts.first_row, texts.first_row + texts.rows)
            lists = batch.column("places").slice(texts.first_row, texts.rows)
            places = lists.flatten().to_numpy(zero_copy_only=False)
            sizes = np.maximum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False), 0)
            owner = np.repeat(np.arange(texts.rows), sizes)
            mine = (places >> 48) == tags[rows][owner]
            places, owner = places[mine], owner[mine]
            start = words.bounds[owner] + ((places >> 16) & 0xFFFFFFFF)
            change = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(change, start, 1)
            np.add.at(change, start + (places & 0xFFFF) + WINDOW - 1, -1)
            gone = np.cumsum(change[:-1]) > 0
            data, offsets = _join_words(texts.data, texts.offsets, words, ~gone)
            text = pa.LargeStringArray.from_buffers(texts.rows, pa.py_buffer(offsets), pa.py_buffer(data))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(texts.first_row, texts.rows),
                    pa.array(np.diff(words.bounds)),
                    pa.array(row_sums(gone, words.bounds)),
                    text.cast(pa.string()),
                ],
                names=["doc_id", "n_words", "n_removed", "kept_text"],
            )


def _join_words(data, offsets, words, kept) -> tuple[np.ndarray, np.ndarray]:
    """The kept words of every row, with one space between them."""
    edge = np.zeros(len(data) + 1, np.int8)
    edge[words.starts[kept]] += 1
    edge[words.ends[kept]] -= 1
    keep = np.cumsum(edge[:-1], dtype=np.int8).astype(bool)
    at = np.flatnonzero(kept)
    rows = np.searchsorted(words.bounds, at, side="right") - 1
    followed = at[:-1][rows[1:] == rows[:-1]]
    out = data.copy()
    out[words.ends[followed]] = 32
    keep[words.ends[followed]] = True
    total = np.zeros(len(data) + 1, np.int64)
    np.cumsum(keep, out=total[1:])
    return out[keep], total[offsets]


def remove_repeats(docs: DataFrame, bucket_words: int = BUCKET_WORDS) -> DataFrame:
    """Every document without the passages of 13 words or more that a smaller ``doc_id`` has, too.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the other words
    with one space between them.  Passages are judged on the input.  One row comes
    back per input row; repeats within one document, or in rows that share a
    ``doc_id``, stay; a row without a ``doc_id`` counts as the last document; texts that are NULL, empty or shorter than 13 words lose nothing.
    """
    last = F.lit((1 << 63) - 1)
    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), last).alias("doc_id"), F.pmod(F.xxhash64("text"), F.lit(1 << 15)).alias("tag"), "text"
    )
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, math.ceil(size / 6 / bucket_words))
    packed = rows.mapInArrow(_pack(buckets, HELD_PASSAGES), _PACKED)
    places = packed.groupBy("bucket").applyInArrow(_match, "doc_id long, place long")
    places = places.groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    kept = rows.join(places, "doc_id", "left").mapInArrow(
        _cut, "doc_id long, n_words long, n_removed long, kept_text string"
    )
    return kept.withColumn("doc_id", F.when(F.col("doc_id") != last, F.col("doc_id")))
