"""Byte-pair encoding and decoding of whole texts with a word-level vocabulary.

A word is a row of adjacent parts with the rank of every adjacent pair beside it.
The pair with the lowest rank is found by a scan, its inner boundary is deleted,
and the ranks of its two neighbours are looked up anew, until no pair has a rank.
All short words of one length class are merged side by side, as rows of one array.
Ids equal those of the ``tokenizers`` library for the same vocabulary file: the
special tokens of the file are found first, then each text is normalised, split into
words and merged.

Words repeat, so each distinct word of a piece of text is encoded once.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.words import Texts, find_words, text_chunks

#: Bytes of a word up to which its pairs are scanned; a longer word keeps them in a heap.
SHORT_WORD = 128
#: Words that are merged side by side.
_ROWS = 1 << 15
_NO_RANK = np.iinfo(np.int32).max
_WORD_END = "</w>"
#: Words with characters from here on are split by the library, whose Unicode tables may be older.
_OTHER_SCRIPTS = "[\u0530-\U0010ffff]"


def byte_symbols() -> list[str]:
    """The character that stands for each byte: itself if it is printable, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [byte for byte in range(256) if byte not in printable]
    return [chr(byte) if byte in printable else chr(0x100 + hidden.index(byte)) for byte in range(256)]


class Vocabulary:
    """A vocabulary file of the ``tokenizers`` library: lower-cased words, byte symbols, ``</w>`` at word ends."""

    def __init__(self, definition: str) -> None:
        import regex
        from tokenizers import Tokenizer

        parsed = json.loads(definition)
        model, added = parsed["model"], parsed["added_tokens"]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != _WORD_END:
            raise ValueError("the vocabulary must be a BPE model with word ends")
        ids: dict[str, int] = model["vocab"]
        self.tokens = {number: token.encode() for token, number in ids.items()}
        self.tokens |= {token["id"]: token["content"].encode() for token in added}
        self.special = {token["content"]: token["id"] for token in added}
        special = "|".join(map(re.escape, self.special)) or r"(?!)"
        self.find_special, self.find_rare = re.compile(special), re.compile(f"{_OTHER_SCRIPTS}|{special}")
        self.find_words = regex.compile(parsed["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] + r"|\n")
        self.rules = Tokenizer.from_str(definition)
        symbols = byte_symbols()
        self.byte_of = {symbol: byte for byte, symbol in enumerate(symbols)}
        self.inner = np.array([ids[symbol] for symbol in symbols], np.int32)
        self.last = np.array([ids[symbol + _WORD_END] for symbol in symbols], np.int32)
        # Pairs in the order of their key, each with its rank; and the id that each rank makes.
        self.size = max(self.tokens) + 1
        keys = np.array([ids[left] * self.size + ids[right] for left, right in model["merges"]], np.int64)
        self.pairs, self.ranks = np.unique(keys, return_index=True)
        self.ranks = self.ranks.astype(np.int32)
        self.made = np.array([ids[left + right] for left, right in model["merges"]], np.int32)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of every pair, ``_NO_RANK`` where the vocabulary has none or a part is missing (-1)."""
        keys = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where((self.pairs[at] == keys) & (left >= 0) & (right >= 0), self.ranks[at], _NO_RANK)

    def _merge_rows(self, parts: np.ndarray) -> np.ndarray:
        """Merge every row of parts; free places at its end hold -1."""
        done, rows = np.full_like(parts, -1), np.arange(len(parts))
        ranks = self.rank(parts[:, :-1], parts[:, 1:])
        while True:
            at = ranks.argmin(axis=1)
            least = ranks[np.arange(len(rows)), at]
            ended = least == _NO_RANK
            if ended.any():
                done[rows[ended], : parts.shape[1]] = parts[ended]
                parts, ranks, rows, at, least = (x[~ended] for x in (parts, ranks, rows, at, least))
            if not len(rows):
                return done
            # Delete the boundary behind part ``at``: later parts and ranks move up by one.
            each, place = np.arange(len(rows)), np.arange(parts.shape[1] - 1)
            parts = np.where(place <= at[:, None], parts[:, :-1], parts[:, 1:])
            parts[each, at] = self.made[least]
            if parts.shape[1] == 1:
                done[rows, :1] = parts
                return done
            ranks = np.where(place[:-1] < at[:, None], ranks[:, :-1], ranks[:, 1:])
            for near in (at - 1, at):
                own = np.flatnonzero((near >= 0) & (near < ranks.shape[1]))
                left = near[own]
                ranks[own, left] = self.rank(parts[own, left], parts[own, left + 1])

    def merge_short(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, as little-endian 32-bit integers; words have up to ``SHORT_WORD`` bytes."""
        sizes = np.array([len(word) for word in words])
        order, out = np.argsort(sizes, kind="stable"), [b""] * len(words)
        start = 0
        while start < len(order):
            width = int(sizes[order[start]])
            width += width // 4
            stop = min(int(np.searchsorted(sizes[order], width, side="right")), start + _ROWS)
            some = order[start:stop]
            lengths = sizes[some]
            data = np.frombuffer(b"".join(words[i] for i in some.tolist()), np.uint8)
            parts = np.full((len(some), max(width, 2)), -1, np.int32)
            parts[np.arange(parts.shape[1]) < lengths[:, None]] = self.inner[data]
            parts[np.arange(len(some)), lengths - 1] = self.last[data[np.cumsum(lengths) - 1]]
            merged = self._merge_rows(parts)
            counts = (merged >= 0).sum(axis=1)
            raw, stride = merged.astype("<i4").tobytes(), 4 * merged.shape[1]
            for i, (word, count) in enumerate(zip(some.tolist(), counts.tolist())):
                out[word] = raw[i * stride : i * stride + 4 * count]
            start = stop
        return out

    def merge_long(self, word: bytes) -> bytes:
        """As ``merge_short`` for one word of any length: its pairs wait in a heap, its parts are linked."""
        parts = [*self.inner[np.frombuffer(word[:-1], np.uint8)].tolist(), int(self.last[word[-1]])]
        count = len(parts)
        before, after = list(range(-1, count - 1)), list(range(1, count + 1))
        known: dict[tuple[int, int], int] = {}

        def rank(left: int, right: int) -> int:
            if (left, right) not in known:
                known[left, right] = int(self.rank(np.array([left]), np.array([right]))[0])
            return known[left, right]

        waiting = [(rank(left, right), i, left, right) for i, (left, right) in enumerate(zip(parts, parts[1:]))]
        waiting = [pair for pair in waiting if pair[0] < _NO_RANK]
        heapq.heapify(waiting)
        while waiting:
            least, at, left, right = heapq.heappop(waiting)
            gone = after[at]
            if parts[at] != left or gone >= count or parts[gone] != right:
                continue  # one of the two has been merged since
            parts[at], parts[gone] = int(self.made[least]), -1
            after[at] = after[gone]
            if after[at] < count:
                before[after[at]] = at
            for i in (before[at], at):
                if i >= 0 and after[i] < count and (found := rank(parts[i], parts[after[i]])) < _NO_RANK:
                    heapq.heappush(waiting, (found, i, parts[i], parts[after[i]]))
        return np.array([part for part in parts if part >= 0], "<i4").tobytes()

    def merge(self, words: set[bytes]) -> dict[bytes, bytes]:
        """The ids of every word."""
        short = [word for word in words if len(word) <= SHORT_WORD]
        found = dict(zip(short, self.merge_short(short)))
        return found | {word: self.merge_long(word) for word in words if len(word) > SHORT_WORD}

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of each text; none of them holds white space."""
        out = [b""] * len(pieces)
        rare = {i for i, piece in enumerate(pieces) if self.find_rare.search(piece)}
        plain = [i for i in range(len(pieces)) if i not in rare]
        # Capital sigma is lower-cased alike at the end of a word and inside it.
        text = unicodedata.normalize("NFC", "\n".join(pieces[i] for i in plain)).replace("\u03a3", "\u03c3").lower()
        words = [word.encode() for word in self.find_words.findall(text)]
        split = {i: self._split_rare(pieces[i]) for i in rare}
        ids = self.merge({*words, *(part for parts in split.values() for part in parts if isinstance(part, bytes))})
        ids[b"\n"] = b"\xff\xff\xff\xff"
        flat = b"".join(map(ids.__getitem__, words))
        ends = np.append(np.flatnonzero(np.frombuffer(flat, "<i4") == -1), len(flat) // 4) * 4
        starts = np.append(0, ends[:-1] + 4)
        for i, start, end in zip(plain, starts.tolist(), ends.tolist()):
            out[i] = flat[start:end]
        for i, parts in split.items():
            out[i] = b"".join(ids[part] if isinstance(part, bytes) else part.to_bytes(4, "little") for part in parts)
        return out

    def _split_rare(self, piece: str) -> list[bytes | int]:
        """Words as bytes and special tokens as ids, in text order."""
        parts: list[bytes | int] = []
        start = 0
        for found in [*self.find_special.finditer(piece), None]:
            text = self.rules.normalizer.normalize_str(piece[start : found.start() if found else None])
            for word, _ in self.rules.pre_tokenizer.pre_tokenize_str(text):
                parts.append(bytes(map(self.byte_of.__getitem__, word)))
            if found:
                parts.append(self.special[found.group()])
                start = found.end()
        return parts

    def decode(self, ids: bytes) -> bytes:
        """The tokens of ``ids`` with a space between them, in UTF-8."""
        return b" ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<i4").tolist()))


_vocabularies: dict[int, Vocabulary] = {}


def _vocabulary(definition) -> Vocabulary:
    """The vocabulary of a broadcast file, parsed once per Python worker."""
    if definition.value[0] not in _vocabularies:
        _vocabularies.clear()
        _vocabularies[definition.value[0]] = Vocabulary(definition.value[1])
    return _vocabularies[definition.value[0]]


def _encode_rows(vocabulary: Vocabulary, texts: Texts) -> Iterator[bytes]:
    """Per row, its ids as little-endian 32-bit integers.

    No word, special token or composed character spans white space, so the texts are
    cut there and every distinct piece is encoded once.
    """
    words = find_words(texts)
    _, first, number = np.unique(words.hashes, return_index=True, return_inverse=True)
    data = texts.data.tobytes()
    pieces = vocabulary.encode_pieces(
        [data[start:end].decode() for start, end in zip(words.starts[first].tolist(), words.ends[first].tolist())]
    )
    numbers = number.tolist()
    for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        yield b"".join(map(pieces.__getitem__, numbers[start:end]))


def _encode(definition, decoded: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(definition)
        for batch in batches:
            for texts in text_chunks(batch.column("text")):
                rows = list(_encode_rows(vocabulary, texts))
                columns = {"doc_id": batch.column("doc_id").slice(texts.first_row, texts.rows), "ids": pa.array(rows, pa.binary())}
                if decoded:
                    columns["decoded"] = pa.array(map(vocabulary.decode, rows), pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return run


def _broadcast(df: DataFrame, vocabulary_file: str):
    with open(vocabulary_file, encoding="utf-8") as file:
        definition = file.read()
    return df.sparkSession.sparkContext.broadcast((hash(definition), definition))


def encode_texts(docs: DataFrame, vocabulary_file: str, decoded: bool = False) -> DataFrame:
    """``doc_id`` and the token ``ids`` of every whole text; with ``decoded``, also the text these ids stand for.

    ``ids`` are little-endian 32-bit integers, one after the other, as token files hold
    them.  One row comes back per input row, whatever its ``doc_id``; NULL and empty
    texts have no ids, and other columns are ignored.  A text of any length is one row,
    and a very long word takes time in proportion to its length.
    """
    schema = "doc_id long, ids binary" + (", decoded string" if decoded else "")
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(_encode(_broadcast(docs, vocabulary_file), decoded), schema)


def decode_ids(encoded: DataFrame, vocabulary_file: str) -> DataFrame:
    """``doc_id`` and ``text``, the tokens of ``ids`` with a space between them; NULL reads as no ids."""
    definition = _broadcast(encoded, vocabulary_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(definition)
        for batch in batches:
            texts = [vocabulary.decode(ids or b"") for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string())], names=["doc_id", "text"]
            )

    return encoded.select(F.col("doc_id").cast("long"), "ids").mapInArrow(run, "doc_id long, text string")
