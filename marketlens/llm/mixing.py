"""Mix sources to target weights by pivotal dependent rounding.

Every source gets a target number of words.  Each of its documents is then
worth ``target / source size`` copies: a whole number that all of them get, and
a fraction.  Fractions are settled in pairs.  Words move at random from one
document of the pair to the other until one of them holds no copy or a whole
one, so the pair's words stay the same and every document keeps its expected
number of copies.  Each group of documents leaves at most one fraction, and
the leftovers of 64 groups form a group of the next level, up to one per
source.  A source's words therefore miss its target by less than one document.
"""

from __future__ import annotations

import math
import zlib
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.stored import row_key, stored

WORD = r"[^\x20\x09-\x0D]+"
GROUP_ROWS = 2000
FAN_IN = 64
_SCHEMA = "source string, bucket long, doc_id long, size long, whole int, part double"


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``: the words of the whole text (NULL: 0)."""
    return docs.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    )


def source_targets(sources: DataFrame, max_repeat: float = 3.0) -> DataFrame:
    """Add ``target`` to rows of ``source, source_size, weight``.

    Targets share the sum of all sizes by weight.  No target exceeds
    ``max_repeat`` times its source's size; what is cut off is shared again
    among the others until none is above.
    """
    size, weight = F.col("source_size"), F.col("weight")
    level = 0.0
    while True:
        capped = weight * level > size * max_repeat
        row = sources.agg(
            F.sum(size).alias("total"),
            F.sum(F.when(capped, size * max_repeat).otherwise(0.0)).alias("fixed"),
            F.sum(F.when(capped, 0.0).otherwise(weight)).alias("open"),
        ).first()
        if not row["open"]:
            break
        raised = (row["total"] - row["fixed"]) / row["open"]
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    return sources.withColumn("target", F.least(weight * level, size * max_repeat))


def settle(part: np.ndarray, size: np.ndarray, rng: np.random.Generator, last: bool) -> np.ndarray:
    """Make all fractions of copies in ``part`` 0 or 1 but one; with ``last``, that one too.

    The sum of ``part * size`` stays the same until the last fraction is rounded.
    """
    part = part.astype(float).copy()
    draws = rng.random(len(part) + 1)
    held = -1
    for i in np.flatnonzero((part > 0) & (part < 1)):
        if held < 0:
            held = i
            continue
        a, b = part[held] * size[held], part[i] * size[i]
        up, down = min(size[held] - a, b), min(a, size[i] - b)
        gains = draws[i] * (up + down) < down
        moved = up if gains else -down
        part[held], part[i] = (a + moved) / size[held], (b - moved) / size[i]
        # The side that set the limit is settled exactly, free of rounding error.
        if gains:
            done, value = (held, 1.0) if size[held] - a <= b else (i, 0.0)
        else:
            done, value = (held, 0.0) if a <= size[i] - b else (i, 1.0)
        part[done] = value
        other = i if done == held else held
        if part[other] < 1e-9 or part[other] > 1 - 1e-9:
            part[other] = round(part[other])
            held = -1
        else:
            held = other
    if last and held >= 0:
        part[held] = float(draws[-1] < part[held])
    return part


def _settle_group(seed: int, level: int, last: bool):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        # Large documents first: the one that is left over at the end is then likely a small one.
        group = group.sort_values(["size", "doc_id"], ascending=False, ignore_index=True)
        source = group["source"].iloc[0]
        name = zlib.crc32(source.encode()) if isinstance(source, str) else 1 << 32
        rng = np.random.default_rng([seed, level, name, int(group["bucket"].iloc[0])])
        group["part"] = settle(group["part"].to_numpy(), group["size"].to_numpy(), rng, last)
        return group

    return run


def choose_copies(sizes: DataFrame, weights: DataFrame, max_repeat: float = 3.0, seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    ``sizes`` has one row per document (``doc_id, source, size``), ``weights``
    one per source (``source, weight``); a source without a weight has target 0.
    Adds ``source_size``, ``target`` and ``copies``.  Equal input gives equal
    output, in any order of rows.  Repeated rows are documents of their own; a
    document without words is not taken.
    """
    sizes = stored(sizes, "mix-sizes")
    weights = weights.select(F.col("source").alias("named"), "weight")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    totals = totals.join(weights, F.col("source").eqNullSafe(F.col("named")), "left")
    totals = totals.select("source", "source_size", "n_docs", F.coalesce("weight", F.lit(0)).cast("double").alias("weight"))
    targets = stored(source_targets(stored(totals, "mix-sources"), max_repeat), "mix-targets")
    targets = targets.select(F.col("source").alias("of"), "source_size", "target", "n_docs")

    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    groups = F.ceil(F.col("n_docs") / GROUP_ROWS).cast("long")
    rows = sizes.join(targets, F.col("source").eqNullSafe(F.col("of"))).select(
        "source",
        F.pmod(F.xxhash64("doc_id"), groups).alias("bucket"),
        "doc_id",
        "size",
        F.floor(rate).cast("int").alias("whole"),
        (rate - F.floor(rate)).alias("part"),
    )
    most = targets.agg(F.max("n_docs")).first()[0] or 0
    widest, level, settled = math.ceil(most / GROUP_ROWS), 0, []
    while True:
        last = widest <= 1
        rows = rows.groupBy("source", "bucket").applyInPandas(_settle_group(seed, level, last), _SCHEMA)
        rows = stored(rows, f"mix-level-{level}")
        whole = F.col("part").isin(0.0, 1.0)
        settled.append(rows.filter(whole))
        if last:
            break
        rows = rows.filter(~whole).withColumn("bucket", F.floor(F.col("bucket") / FAN_IN))
        widest, level = math.ceil(widest / FAN_IN), level + 1
    done = reduce(DataFrame.unionByName, settled)
    return done.join(targets, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("whole") + F.col("part")).cast("int").alias("copies")
    )


def repeating_weights(sizes: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Weights for the sources in code-point order, NULL last, that repeat ``cycle``.

    The numbering sorts one row per source.
    """
    numbered = sizes.select("source").distinct().selectExpr(
        "source", "row_number() over (order by source asc nulls last) - 1 as place"
    )
    cycle_column = F.array(*(F.lit(float(w)) for w in cycle))
    return numbered.select("source", F.get(cycle_column, (F.col("place") % len(cycle)).cast("int")).alias("weight"))


def mix_documents(docs: DataFrame, weights: DataFrame, max_repeat: float = 3.0, seed: int = 0) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it, whatever its ``doc_id``.

    Rows with equal ``doc_id``, source and text are taken equally often.
    """
    key = row_key("doc_id", "source", "text")
    copies = choose_copies(document_sizes(docs.select(key.alias("doc_id"), "source", "text")), weights, max_repeat, seed)
    taken = copies.filter("copies > 0").groupBy(F.col("doc_id").alias("key")).agg(F.max("copies").alias("copies"))
    repeated = docs.select(F.struct("*").alias("doc"), key.alias("key")).join(taken, "key")
    return repeated.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")
