"""Token ids on disk in training order.

Documents are tokenised and packed into sequences of equal length.  A keyed
Feistel permutation with cycle-walking gives every sequence its slot in the
training order.  Each range of slots is one shard file of fixed-stride records,
so a reader finds any slot by arithmetic and resumes wherever it stopped.
"""

from __future__ import annotations

import base64
import math
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.stored import stored
from marketlens.llm.words import BETWEEN_SPACES, Texts, find_words, mix, text_chunks

#: Tokens in a sequence, and sequences in a shard file.
SEQUENCE_TOKENS = 2048
SHARD_SEQUENCES = 8192
ROUNDS = 6

#: How the byte-level vocabularies split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts whose white space is not just single spaces and line feeds inside.
_ODD_SPACE = (
    r"  | \n|\n |\A[ \n]|[ \n]\z|[\t\x0B-\r\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


class Encoder:
    """Texts to token ids, with each distinct word tokenised once per chunk of text.

    The split pattern never matches across the start of a single space, so words
    can be tokenised apart, each with the space before it.
    """

    def __init__(self, ranks: bytes) -> None:
        import tiktoken

        vocabulary = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.end = max(vocabulary.values()) + 1
        self.kind = np.dtype("<u2" if self.end < 1 << 16 else "<u4")
        self.bpe = tiktoken.Encoding("packed", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary, special_tokens={})
        self.tab = vocabulary[b"\t"]

    def _whole(self, text: str) -> np.ndarray:
        return self.bpe.encode_to_numpy(text, disallowed_special=()).astype(self.kind)

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each whole text, equal to those of one pass over it; none for NULL."""
        odd = pc.fill_null(pc.match_substring_regex(column, _ODD_SPACE), False).to_numpy(zero_copy_only=False)
        for texts in text_chunks(column):
            apart = ~odd[texts.first_row : texts.first_row + texts.rows]
            ids, offsets = self._by_word(texts, apart)
            for row, easy in enumerate(apart.tolist()):
                if easy:
                    yield ids[offsets[row] : offsets[row + 1]]
                else:
                    yield self._whole(texts.data[texts.offsets[row] : texts.offsets[row + 1]].tobytes().decode())

    def _by_word(self, texts: Texts, apart: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the rows flagged in ``apart``, one after the other, and their offsets."""
        words = find_words(texts, BETWEEN_SPACES)
        sizes = np.diff(words.bounds)
        first = np.zeros(len(words.hashes), bool)
        first[words.bounds[:-1][sizes > 0]] = True
        used = np.flatnonzero(np.repeat(apart, sizes))
        if not len(used):
            return np.empty(0, self.kind), np.zeros(texts.rows + 1, np.int64)
        keys = np.where(first, mix(words.hashes), words.hashes)[used]
        _, index, number = np.unique(keys, return_index=True, return_inverse=True)
        distinct, raw = used[index], texts.data.tobytes()
        # Every word follows a tab, which is a token of its own and marks where the word begins.
        listed = b"".join(
            (b"\t" if head else b"\t ") + raw[a:b]
            for a, b, head in zip(words.starts[distinct].tolist(), words.ends[distinct].tolist(), first[distinct].tolist())
        )
        ids = self._whole(listed.decode())
        tabs = np.append(np.flatnonzero(ids == self.tab), len(ids))
        length = np.zeros(len(words.hashes), np.int64)
        length[used] = (np.diff(tabs) - 1)[number]
        ends = np.append(0, np.cumsum(length))
        shift = (tabs[:-1] + 1)[number] - ends[used]
        return ids[np.repeat(shift, length[used]) + np.arange(ends[-1])], ends[words.bounds]


_encoders: dict[int, Encoder] = {}


def _encoder(ranks) -> Encoder:
    """The encoder of a broadcast vocabulary, made once per Python worker."""
    key = zlib.crc32(ranks.value)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(ranks.value)
    return _encoders[key]


def _encoded(encoder: Encoder, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    """``doc_id`` and token ids of every text that is not NULL or empty."""
    for batch in batches:
        for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text"))):
            if len(ids):
                yield doc_id, ids


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a path or a URI, also in Hadoop's form ``file:/path``."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", folder))


def permute(index: np.ndarray, count: int, key: int) -> np.ndarray:
    """A keyed one-to-one mapping of ``0 .. count - 1`` onto itself.

    A Feistel network permutes the next even power of two; values that land
    outside the range walk on until they are inside.
    """
    half = np.uint64(max(1, math.ceil(math.log2(max(count, 2)) / 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(ROUNDS, dtype=np.uint64) + mix(np.array([key % (1 << 64)], np.uint64)))
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for round_key in keys:
            left, right = right, left ^ (mix(right ^ round_key) & mask)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= count]
    return out.astype(np.int64)


def _count(ranks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, size = _encoder(ranks), 0
        for _, ids in _encoded(encoder, batches):
            size += len(ids) + 1
        yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "tokens": [size]})

    return run


def _pack(ranks, first: dict[int, int], total: int, key: int, length: int):
    """Sequences of one partition with their slots; the last one is filled up with end tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks)
        width = encoder.kind.itemsize
        end = np.array([encoder.end], encoder.kind).tobytes()
        stride, part = length * width, TaskContext.get().partitionId()
        number, held, docs = first[part], bytearray(), []

        def rows(sequences: list[tuple[bytes, list[int], int]]) -> pa.RecordBatch:
            slots = permute(np.arange(number, number + len(sequences)), total, key)
            tokens, ids, sizes = zip(*sequences)
            return pa.RecordBatch.from_arrays(
                [pa.array(slots), pa.array(ids, pa.list_(pa.int64())), pa.array(sizes, pa.int32()), pa.array(tokens, pa.binary())],
                names=["slot", "doc_ids", "n_tokens", "tokens"],
            )

        ready: list[tuple[bytes, list[int], int]] = []
        for doc_id, ids in _encoded(encoder, batches):
            held += ids.tobytes() + end
            docs.append(doc_id)
            at = 0
            while len(held) - at >= stride:
                ready.append((bytes(held[at : at + stride]), docs, length))
                at += stride
                docs = [doc_id] if len(held) > at else []
            del held[:at]
            if len(ready) >= 1000:
                yield rows(ready)
                number, ready = number + len(ready), []
        if held:
            ready.append((bytes(held) + end * (length - len(held) // width), docs, len(held) // width))
        if ready:
            yield rows(ready)
            number += len(ready)
        if number != first[part + 1]:
            raise RuntimeError("the documents changed between two reads; store them before packing")

    return run


def _write(folder: str, shard_sequences: int):
    """Write each shard of a partition sorted by slot, and list its records."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open_folder(folder)
        shard, out, draft = -1, None, ""

        def close() -> None:
            if out is not None:
                out.close()
                system.move(draft, f"{root}/{shard_name(shard)}")

        for batch in batches:
            slots = batch.column("slot").to_numpy()
            checks = []
            for slot, tokens in zip(slots.tolist(), batch.column("tokens")):
                if slot // shard_sequences != shard:
                    close()
                    shard = slot // shard_sequences
                    draft = f"{root}/.{shard_name(shard)}-{uuid.uuid4().hex}"
                    out = system.open_output_stream(draft)
                record = tokens.as_buffer()
                out.write(record)
                checks.append(zlib.crc32(record))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("slot"),
                    pa.array(slots // shard_sequences),
                    pa.array(slots % shard_sequences),
                    batch.column("doc_ids"),
                    batch.column("n_tokens"),
                    pa.array(checks, pa.int64()),
                ],
                names=["slot", "shard", "record", "doc_ids", "n_tokens", "crc32"],
            )
        close()

    return run


def shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def write_training_order(
    docs: DataFrame,
    ranks_file: str,
    folder: str,
    key: int = 0,
    length: int = SEQUENCE_TOKENS,
    shard_sequences: int = SHARD_SEQUENCES,
) -> DataFrame:
    """Write all documents as token shards to ``folder``; returns one row per sequence.

    ``ranks_file`` is a byte-level vocabulary of token and rank per line.  Every
    document ends with the id after the last rank.  Rows: ``slot``, ``shard`` and
    ``record`` (its place), ``doc_ids`` in it, ``n_tokens`` before filling, ``crc32``.
    NULL and empty texts add nothing; repeated rows are packed as often as they
    occur.  Texts are tokenised twice, first to count, so that ids are stored once;
    ``docs`` must read the same both times, as stored tables do.
    """
    spark = docs.sparkSession
    with open(ranks_file, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    counts = rows.mapInArrow(_count(ranks), "part long, tokens long").collect()
    first, total = {0: 0}, 0
    for part, tokens in sorted(map(tuple, counts)):
        first[part] = total
        total += -(-tokens // length)
        first[part + 1] = total
    system, root = _open_folder(folder)
    system.create_dir(root, recursive=True)
    packed = rows.mapInArrow(
        _pack(ranks, first, total, key, length), "slot long, doc_ids array<long>, n_tokens int, tokens binary"
    )
    shards = max(1, -(-total // shard_sequences))
    ordered = packed.repartitionById(shards, (F.col("slot") / shard_sequences).cast("int")).sortWithinPartitions("slot")
    index = ordered.mapInArrow(
        _write(folder, shard_sequences),
        "slot long, shard long, record long, doc_ids array<long>, n_tokens int, crc32 long",
    )
    return stored(index, "training-order")


def read_slots(
    folder: str, first: int, count: int, kind: str = "<u2", length: int = SEQUENCE_TOKENS, shard_sequences: int = SHARD_SEQUENCES
) -> Iterator[np.ndarray]:
    """The token ids of ``count`` slots from ``first`` on, in training order."""
    system, root = _open_folder(folder)
    stride, slot = length * np.dtype(kind).itemsize, first
    while slot < first + count:
        with system.open_input_file(f"{root}/{shard_name(slot // shard_sequences)}") as file:
            file.seek(slot % shard_sequences * stride)
            for slot in range(slot, min(first + count, (slot // shard_sequences + 1) * shard_sequences)):
                if len(record := file.read(stride)) < stride:
                    return
                yield np.frombuffer(record, kind)
        slot += 1
