"""The corpus operators applied to a folder of tables, one function per job.

The folder holds ``documents``, ``labels``, ``benchmark`` and ``pages`` as
``<table>.parquet``.  Each function reads its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (
    decontamination,
    hard_negatives,
    host_rules,
    mixing,
    pseudonyms,
    quality_model,
    repeated_passages,
    secret_scan,
    similar_sets,
    training_order,
    url_filter,
    whitening,
    word_pieces,
)
from marketlens.sources.layers import scratch_dir

#: Rules of the url job: (host, path, verdict).
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

#: Words in a host name that put the host on the url job's block list.
BLOCKED_HOST_WORDS = ["ads", "adult", "bets", "betting", "casino", "pills", "poker", "porn", "sex", "spam", "xxx"]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and the verdict of the quality rules for every document."""
    return host_rules.apply_rules(_table(spark, data_dir, "documents"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighing 1, 2, 3 in turn, takes of every document."""
    sizes = mixing.document_sizes(_table(spark, data_dir, "documents"))
    copies = mixing.choose_copies(sizes, mixing.repeating_weights(sizes))
    return copies.withColumn("taken", F.col("copies") * F.col("size")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document; a fifth of the labels is held out for testing."""
    held_out = lambda column: F.crc32(F.col(column).cast("string").cast("binary")) % 5 == 0
    labels = _table(spark, data_dir, "labels").filter(~held_out("doc_id")).select("doc_id", F.col("quality").alias("label"))
    scores = quality_model.score_documents(_table(spark, data_dir, "documents"), labels)
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far passages of the benchmark cover every document."""
    found = decontamination.find_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    n_hit = F.size("hits").cast("long")
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("item_ids"), ",").cast("binary"), 256).alias("items_sha256"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block the url of every page, by rules and a list of hosts."""
    values = ", ".join(f"('{host}', '{path}', '{verdict}')" for host, path, verdict in URL_RULES)
    rules = spark.sql(f"select * from values {values} as rules(host, path, verdict)")
    pages = _table(spark, data_dir, "pages")
    return url_filter.judge_urls(pages, rules, url_filter.hosts_with_words(pages, BLOCKED_HOST_WORDS))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that an earlier document has, as a digest."""
    kept = repeated_passages.remove_repeats(_table(spark, data_dir, "documents"))
    digest = F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")
    return kept.select("doc_id", "n_words", "n_removed", digest)


def join_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document and its number of links."""
    return similar_sets.join_similar(_table(spark, data_dir, "documents"))


def write_training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards to a new folder; the place of every sequence."""
    return shards_of(_table(spark, data_dir, "documents"))


def shards_of(docs: DataFrame) -> DataFrame:
    """Write ``docs`` as token shards under the checkpoint folder, with the vocabulary in ``TOKENIZER_DIR``."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    folder = scratch_dir(docs.sparkSession, "token-shards")
    return training_order.write_training_order(docs, ranks, folder).withColumn("folder", F.lit(folder))


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to, with the vocabulary in ``TOKENIZER_DIR``."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = word_pieces.encode_texts(_table(spark, data_dir, "documents"), vocabulary, decoded=True)
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four whitened components of every embedding."""
    return whitening.whiten(_table(spark, data_dir, "embeddings"))


def mine_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding; every seventh is moved to the next of ten labels first."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = _table(spark, data_dir, "embeddings").withColumn("label", moved)
    return hard_negatives.mine(rows, F.col("vec_id") % 100 == 0)


def pseudonymise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with pseudonyms for personal data, under the secret key in ``PSEUDONYM_KEY``."""
    key = os.environ.get("PSEUDONYM_KEY")
    if not key:
        raise ValueError("set PSEUDONYM_KEY to a secret: whoever knows the key can undo the pseudonyms")
    return pseudonyms.replace_personal_data(_table(spark, data_dir, "documents"), key)


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets found in all documents."""
    return secret_scan.scan(_table(spark, data_dir, "documents"))
