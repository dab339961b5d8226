"""Quality rules with host-level verdicts.

Every document is measured once.  Rule failures are then counted per host,
each host's failure rate is shrunk towards the corpus with a beta prior fitted
to all hosts, and the hosts' verdicts are joined back to their documents.  A
host with few documents therefore needs much stronger evidence than a large
one before all of its documents go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.stored import row_key, stored
from marketlens.llm.words import SPACED, find_words, mix, row_sums, spread, text_chunks, windows, within_rows

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
REPEAT_WINDOW = 5

#: Rules that every document must pass, whatever its host.
BASE_RULES: dict[str, Column | str] = {
    "too_short": "n_words < 10",
    "repetitive": "100 * n_repeat_words > 20 * n_words",
}
#: Further signs of junk; they count against the document and its host.
HOST_RULES: dict[str, Column | str] = {
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "odd_words": "word_chars < 2 * n_words or word_chars > 15 * n_words",
}


def _repeated_words(words) -> np.ndarray:
    """Per row, the words inside windows that occur at least twice in that row."""
    hashes = windows(words.hashes, REPEAT_WINDOW)
    rows = np.repeat(np.arange(len(words.bounds) - 1, dtype=np.uint64), np.diff(words.bounds))
    at = np.flatnonzero(within_rows(words.bounds, REPEAT_WINDOW, len(hashes)))
    keys = hashes[at] ^ mix(rows[at] + np.uint64(1))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(hashes), bool)
    twice[at[order[1:][same]]] = True
    twice[at[order[:-1][same]]] = True
    return row_sums(spread(twice, REPEAT_WINDOW, len(words.hashes)), words.bounds)


def _lines(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines), len(lines) - len(set(lines))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    symbol = np.isin(np.arange(256), list(b"#*$%&|<>"))
    char = SPACED.inside & ((np.arange(256) & 0xC0) != 0x80)
    for batch in batches:
        for texts in text_chunks(batch.column("text")):
            words = find_words(texts)
            data = texts.data.tobytes()
            lines = [_lines(data[a:b]) for a, b in zip(texts.offsets[:-1], texts.offsets[1:])]
            n_lines, n_dup_lines = np.array(lines, np.int64).T
            columns = {
                "n_words": np.diff(words.bounds),
                "word_chars": row_sums(char[texts.data], texts.offsets),
                "n_symbols": row_sums(symbol[texts.data], texts.offsets),
                "n_lines": n_lines,
                "n_dup_lines": n_dup_lines,
                "n_repeat_words": _repeated_words(words),
            }
            ids = batch.select(["doc_id", "host"]).slice(texts.first_row, texts.rows)
            yield pa.RecordBatch.from_arrays(
                [*ids.columns, *(pa.array(columns[name]) for name in MEASURES)],
                names=["doc_id", "host", *MEASURES],
            )


def measure(docs: DataFrame, host: str = "source") -> DataFrame:
    """One row of counts per document (see ``MEASURES``); a NULL text counts as empty.

    ``n_repeat_words`` counts the words in five-word windows that occur twice or
    more in the text, the first occurrence included.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col(host).cast("string").alias("host"), "text")
    return rows.mapInArrow(_measure, "doc_id long, host string, " + ", ".join(f"{m} long" for m in MEASURES))


def beta_prior(total: float, failed: float, hosts: int, squares: float) -> tuple[float, float]:
    """Beta parameters whose mean and spread match the hosts' failure rates.

    ``squares`` is the sum over hosts of documents x rate².  Hosts that differ
    no more than chance allows give a strong prior, worth 1,000 documents.
    """
    mean = min(max(failed / total, 1e-6), 1 - 1e-6)
    chance = mean * (1 - mean)
    between = (squares - total * mean**2 - (hosts - 1) * chance) / total
    strength = min(max(chance / between - 1, 1.0), 1000.0) if between > 0 else 1000.0
    return mean * strength, (1 - mean) * strength


def host_verdicts(measured: DataFrame, rules: dict[str, str], max_rate: float = 0.5) -> DataFrame:
    """Per host: documents, each rule's shrunk failure rate, and whether the host is kept.

    A host goes when a shrunk rate exceeds ``max_rate``.  The counts are partial
    sums, so a host that holds a third of all rows is no burden to one task.
    Documents without a host form one host of their own.
    """
    hosts = measured.groupBy("host").agg(
        F.count("*").alias("n_docs"), *(F.count_if(F.expr(rule)).alias(name) for name, rule in rules.items())
    )
    totals = hosts.agg(
        F.sum("n_docs").alias("total"),
        F.count("*").alias("hosts"),
        *(F.sum(name).alias(name) for name in rules),
        *(F.sum(F.col(name) ** 2 / F.col("n_docs")).alias(f"{name}_squares") for name in rules),
    ).first()
    rates = []
    for name in rules:
        a, b = (1.0, 1.0)
        if totals["total"]:
            a, b = beta_prior(totals["total"], totals[name], totals["hosts"], totals[f"{name}_squares"])
        rates.append(((F.col(name) + a) / (F.col("n_docs") + a + b)).alias(f"{name}_rate"))
    hosts = hosts.select("host", "n_docs", *rates)
    return hosts.withColumn("host_kept", F.greatest(*(F.col(f"{name}_rate") for name in rules), F.lit(0.0)) <= max_rate)


def apply_rules(docs: DataFrame, host: str = "source", max_rate: float = 0.5) -> DataFrame:
    """The verdict on every document: counts, ``base_failed``, ``host_kept`` and ``kept``.

    A document is kept when it passes all rules itself and its host is kept.
    One row comes back per input row: repeated rows are judged alike, empty and
    NULL texts fail as too short, and other columns of ``docs`` are ignored.
    """
    measured = stored(measure(docs, host), "host-rules")
    rules = BASE_RULES | HOST_RULES
    verdicts = host_verdicts(measured, rules).select(F.col("host").alias("judged_host"), "host_kept")
    failed = lambda group: F.expr(" or ".join(f"({rule})" for rule in group.values()))
    return (
        measured.join(verdicts, F.col("host").eqNullSafe(F.col("judged_host")))
        .withColumn("base_failed", failed(BASE_RULES))
        .withColumn("kept", ~F.col("base_failed") & ~failed(HOST_RULES) & F.col("host_kept"))
        .select("doc_id", *MEASURES, "base_failed", "kept", "host", "host_kept")
    )


def keep_documents(docs: DataFrame, host: str = "source", max_rate: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that pass, unchanged, whatever their ``doc_id``."""
    keys = docs.select(row_key("doc_id", host, "text").alias("doc_id"), F.col(host).alias("host"), "text")
    rejected = apply_rules(keys, "host", max_rate).filter(~F.col("kept")).select(F.col("doc_id").alias("key")).distinct()
    rows = docs.select(F.struct("*").alias("doc"), row_key("doc_id", host, "text").alias("key"))
    return rows.join(rejected, "key", "left_anti").select("doc.*")
