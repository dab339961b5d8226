"""Encoding and decoding equal the tokenizers library, text by text."""

import os
import random

import numpy as np
import pytest

from marketlens.llm import word_pieces

tokenizers = pytest.importorskip("tokenizers")


@pytest.fixture(scope="module")
def vocabulary_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(vocabulary_file):
    return tokenizers.Tokenizer.from_file(vocabulary_file)


def made_up_texts():
    """Invented texts: random mixes of scripts, accents, digits, white space and special tokens."""
    rng = random.Random(5)
    letters = "abcdetréΣσςİÉ̈'s19..,!  \n\t\x1c 日本한א߿"
    mixed = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 60))) for _ in range(400)]
    special = [text[:9] + "<|endoftext|>" + text[9:] for text in mixed[:50]]
    odd = ["", " ", "\n\n", "<|startoftext|>", "<|", "it's we'LL", "the" * 400, "x" * 5000, "naïve café " * 3000, "ÀÉ" * 300]
    return mixed + special + odd


def ids_of(row):
    return np.frombuffer(row["ids"], "<u4").tolist()


def test_ids_and_decoded_text_equal_the_library(spark, vocabulary_file, library):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = word_pieces.encode_texts(docs, vocabulary_file, decoded=True).orderBy("doc_id").collect()
    expected = library.encode_batch(texts, add_special_tokens=False)
    assert [ids_of(row) for row in rows] == [encoded.ids for encoded in expected]
    assert [row["decoded"] for row in rows] == [library.decode(e.ids, skip_special_tokens=False) for e in expected]


def test_every_character_is_split_and_merged_like_the_library(vocabulary_file, library):
    texts = [f"a{chr(code)}b" for code in range(0x3000) if not chr(code).isspace()]
    with open(vocabulary_file, encoding="utf-8") as file:
        encoded = word_pieces.Vocabulary(file.read()).encode_pieces(texts)
    expected = library.encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == [e.ids for e in expected]


def test_long_and_short_words_are_merged_alike(vocabulary_file):
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = word_pieces.Vocabulary(file.read())
    words = [b"the" * n for n in range(1, 40)] + [b"a", b"zzzz", b"international"]
    assert vocabulary.merge_short(words) == [vocabulary.merge_long(word) for word in words]


def test_null_repeated_and_missing_rows(spark, vocabulary_file):
    docs = spark.createDataFrame(
        [(1, None, 5), (None, "two words", 6), (3, "same", 7), (3, "same", 7)], "doc_id long, text string, ids int"
    )
    rows = word_pieces.encode_texts(docs, vocabulary_file).collect()
    found = sorted((row["doc_id"] or 0, len(row["ids"])) for row in rows)
    assert found == [(0, 8), (1, 0), (3, 4), (3, 4)]
    assert word_pieces.encode_texts(docs.limit(0), vocabulary_file, decoded=True).count() == 0


def test_decoding_stored_ids(spark, vocabulary_file, library):
    docs = spark.createDataFrame([(1, "Hello, world"), (2, None)], "doc_id long, text string")
    encoded = word_pieces.encode_texts(docs, vocabulary_file)
    rows = {row["doc_id"]: row["text"] for row in word_pieces.decode_ids(encoded, vocabulary_file).collect()}
    assert rows == {1: library.decode(library.encode("Hello, world").ids, skip_special_tokens=False), 2: ""}
