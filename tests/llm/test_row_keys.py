"""Rows without a ``doc_id``, or with another row's, are judged by their own text."""

from collections import Counter

import numpy as np
import pytest

from marketlens.llm import decontamination, host_rules, mixing, repeated_passages, similar_sets
from tests.llm.corpora import docs, prose

GOOD, OTHER, BAD = prose(1, 80), prose(2, 80), "too short"


def texts(df):
    return Counter(row["text"] for row in df.collect())


def test_quality_rules(spark):
    rows = [(None, BAD, "a"), (None, GOOD, "a"), (1, BAD, "a"), (1, OTHER, "a"), (2, None, "a")]
    rows += [(10 + i, prose(100 + i, 60), "a") for i in range(30)]
    kept = texts(host_rules.keep_documents(docs(spark, rows)))
    assert kept == Counter(text for _, text, _ in rows if text not in (BAD, None))


def test_near_duplicates(spark):
    rows = [(5, GOOD, "a"), (None, GOOD, "a"), (3, GOOD + " end", "b"), (5, OTHER, "a"), (None, None, "a"), (7, "", "a")]
    kept = similar_sets.keep_one_of_each(docs(spark, rows))
    assert kept.columns == docs(spark, []).columns
    assert texts(kept) == Counter([GOOD + " end", OTHER, None, ""])


def test_decontamination(spark):
    item = prose(9, 30)
    benchmark = spark.createDataFrame([("item", item)], "item_id string, text string")
    rows = [(None, item, "a"), (1, item, "a"), (1, GOOD, "a"), (None, OTHER, "a"), (None, None, "a")]
    assert texts(decontamination.remove_passages(docs(spark, rows), benchmark)) == Counter([GOOD, OTHER, None])


def test_mixing(spark):
    rows = [(None, prose(i, 40), "a") for i in range(60)] + [(1, prose(200 + i, 40), "b") for i in range(60)]
    table = docs(spark, rows)
    mixed = texts(mixing.mix_documents(table, mixing.repeating_weights(table)))
    taken = [sum(mixed[text] for _, text, source in rows if source == name) for name in "ab"]
    assert taken == [pytest.approx(40, abs=1), pytest.approx(80, abs=1)]


def test_repeated_passages(spark):
    rows = [(1, GOOD, "a"), (2, GOOD, "a"), (None, GOOD, "a"), (None, OTHER, "a"), (None, OTHER + " end", "a")]
    found = repeated_passages.remove_repeats(docs(spark, rows)).collect()
    removed = sorted((r["doc_id"] or 0, r["n_removed"]) for r in found)
    assert removed == [(0, 0), (0, 0), (0, 80), (1, 0), (2, 80)]


def test_token_order_packs_rows_without_an_id(spark, tmp_path):
    import os

    from marketlens.llm import training_order

    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    rows = docs(spark, [(None, GOOD, "a"), (1, None, "a"), (1, OTHER, "a")])
    index = training_order.write_training_order(rows, ranks, f"{tmp_path}/shards", length=16).collect()
    tokens = np.concatenate(list(training_order.read_slots(f"{tmp_path}/shards", 0, len(index), length=16)))
    assert {i for row in index for i in row["doc_ids"]} == {None, 1} and len(tokens) == 16 * len(index)
