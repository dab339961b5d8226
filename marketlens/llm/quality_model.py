"""Document quality by pairwise ranking (Bradley-Terry).

Labelled documents are paired, one good with one bad.  The chance that the good
one wins is the logistic function of the difference of their scores, and a score
is linear in features of the text, so the weights are a logistic regression
without intercept on feature differences.  A quantile of the labelled scores,
the share of bad labels, then separates the classes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.stored import stored
from marketlens.llm.words import find_words, mix, row_sums, text_chunks

#: Labelled documents that are paired with each other, on average, unless there are few.
BLOCK = 800
#: Score at the boundary between the classes.
BOUNDARY = 0.3

FEATURES = ("length", "short", "symbols", "exclaimed", "capitals", "digits", "word_length", "variety", "repeats", "repeated_lines")


def _repeats(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per row, the words that equal an earlier word of the row."""
    rows = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    keys = hashes ^ mix(rows + np.uint64(1))
    _, first = np.unique(keys, return_index=True)
    again = np.ones(len(keys), bool)
    again[first] = False
    return row_sums(again, bounds)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codes = np.arange(256)
    symbol = np.isin(codes, list(b"#*$%&|<>^~_=+{}[]\\@"))
    for batch in batches:
        for texts in text_chunks(batch.column("text")):
            words = find_words(texts)
            data = texts.data
            n = np.diff(words.bounds)
            some = np.maximum(n, 1)
            chars = np.maximum(row_sums((data & 0xC0) != 0x80, texts.offsets), 1)
            per_char = lambda mask: row_sums(mask, texts.offsets) / chars
            next_same = np.zeros(len(words.hashes), bool)
            next_same[1:] = words.hashes[1:] == words.hashes[:-1]
            raw = data.tobytes()
            lines = [raw[a:b].split(b"\n") for a, b in zip(texts.offsets[:-1], texts.offsets[1:])]
            again = _repeats(words.hashes, words.bounds)
            columns = [
                np.log1p(n) / 10,
                1 / some,
                np.minimum(row_sums(symbol[data], texts.offsets) / some, 1),
                np.minimum(row_sums(data == 33, texts.offsets) / some, 1),
                per_char((data >= 65) & (data <= 90)),
                per_char((data >= 48) & (data <= 57)),
                np.minimum(np.abs(chars / some - 6) / 6, 2),
                again / some / np.maximum(np.log1p(n) / 10, 0.1),
                row_sums(next_same, words.bounds) / some,
                np.array([1 - len(set(x)) / len(x) for x in lines]),
            ]
            matrix = np.column_stack(columns).astype(np.float32)
            offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
            ids = batch.select(["doc_id"]).slice(texts.first_row, texts.rows)
            yield pa.RecordBatch.from_arrays(
                [*ids.columns, pa.ListArray.from_arrays(pa.array(offsets), pa.array(matrix.ravel()))], names=["doc_id", "features"]
            )


def text_features(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``features`` (see ``FEATURES``) of every whole text; NULL reads as empty."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_features, "doc_id long, features array<float>")


def preference_pairs(labelled: DataFrame) -> DataFrame:
    """Feature differences, good minus bad, with ``won`` = 1, and their mirror images with 0.

    ``labelled`` has ``doc_id, label, features``.  Rows are dealt to blocks by hash.
    In a block, every document of the larger class meets one of the smaller, in
    turn, so pairs grow with the documents and not with their product.
    """
    blocks = max(64, math.ceil(labelled.count() / BLOCK))
    row = F.struct(F.xxhash64("doc_id").alias("place"), "features")
    block = labelled.groupBy(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(blocks))).agg(
        F.sort_array(F.collect_list(F.when(F.col("label") == 1, row))).alias("good"),
        F.sort_array(F.collect_list(F.when(F.col("label") == 0, row))).alias("bad"),
    )
    block = block.filter("size(good) > 0 and size(bad) > 0")
    difference = F.expr(
        "explode(transform(sequence(0, greatest(size(good), size(bad)) - 1), i -> "
        "zip_with(good[i % size(good)].features, bad[i % size(bad)].features, (g, b) -> cast(g - b as double))))"
    )
    pairs = block.select(difference.alias("difference")).select("difference", F.explode(F.array(F.lit(1.0), F.lit(0.0))).alias("won"))
    return pairs.withColumn("difference", F.expr("if(won = 1, difference, transform(difference, d -> -d))"))


def fit_ranking(labelled: DataFrame) -> tuple[list[float], float]:
    """Weights of the features, and the score quantile that parts bad from good.

    Without both classes, all weights are 0.
    """
    pairs = preference_pairs(labelled).select(array_to_vector("difference").alias("features"), F.col("won").alias("label")).cache()
    if not pairs.take(1):
        return [0.0] * len(FEATURES), 0.0
    model = LogisticRegression(fitIntercept=False, standardization=True, regParam=1e-4, maxIter=50).fit(pairs)
    pairs.unpersist()
    weights = [float(w) for w in model.coefficients]
    bad = labelled.agg(F.avg(F.lit(1.0) - F.col("label"))).first()[0]
    edge = labelled.agg(F.percentile_approx(raw_score(weights), F.lit(float(bad)), F.lit(10_000))).first()[0]
    return weights, float(edge)


def raw_score(weights: list[float]):
    """The linear score of ``features``."""
    return sum(F.get("features", F.lit(i)).cast("double") * w for i, w in enumerate(weights))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher: better) and ``predicted`` for every row of ``docs``.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1); other labels are ignored.  All
    of them train the model.  Scores of ``BOUNDARY`` or
    more, those above the quantile, predict 1.  Repeated rows score alike; an
    empty or NULL text has a score, too.
    """
    features = stored(text_features(docs), "quality-features")
    usable = labels.filter(F.col("label").isin(0, 1)).select(F.col("doc_id").cast("long"), F.col("label").cast("double"))
    labelled = stored(features.join(usable, "doc_id"), "quality-labelled")
    weights, edge = fit_ranking(labelled)
    shift = math.log(BOUNDARY / (1 - BOUNDARY))
    score = 1 / (1 + F.exp(-(raw_score(weights) - edge + shift)))
    return features.select("doc_id", score.alias("score")).withColumn("predicted", (F.col("score") >= BOUNDARY).cast("int"))
