"""Incremental maintenance of stored layers.

Stored tables that take merges are partitioned by ``_bucket`` (a hash of the
ticker) and, for time series, ``_year`` (the bar's calendar year).  A merge
rewrites only the partitions its batch reaches:

1. the batch is reduced to its latest delivery per key (a partial aggregate);
2. the reached partitions of the stored table are read (partition pruning),
   the batch is added and the latest delivery per key is kept again;
3. the result is staged in a folder next to the table, and written back from
   there with dynamic partition overwrite, replacing exactly those partitions.

The overwrite deletes a partition before its new content is in place.  If a
merge stops in between, the next merge into the table finds the staged content
and finishes the replacement first, so no row is lost.  Staged content counts as
complete only while it has its ``_SUCCESS`` file, which goes before anything else
does.  Readers never finish merges, since the merge they see may still be running.

A daily landing therefore rewrites the current year of each bucket, not the
whole history.  Gold follows silver: every ticker with new bars is recomputed
only from its earliest new date, with the few preceding silver rows its
frames need as context, and only the partitions from that year on are
rewritten.

A full refresh stores its layers the same way (``store_table``), so merges keep
them up to date.  A ticker whose sector changed gets the new one in all its bars.

Merging is idempotent: the kept row per key is the maximum of
``(ingested_at, values...)``, so applying a batch twice, or splitting the
same landings into different batches, yields the same table.  The number of
buckets is kept with the table, and a merge with another number is refused.
Without a number given, a refreshed table gets one bucket for every
``BYTES_PER_BUCKET`` of its sources, so that small tables have few files.
"""

from __future__ import annotations

import math
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from marketlens.functions.columns import utc_date
from marketlens.operators.cleaning import attach_sector, clean_bars, latest_delivery
from marketlens.operators.indicators import DEFAULT_PERIODS, Periods, gold_from_silver
from marketlens.schemas import GOLD_COLUMNS, SILVER_COLUMNS

BUCKET = "_bucket"
YEAR = "_year"
#: Buckets of a table that its first merge creates; it will grow.
DEFAULT_BUCKETS = 16
BYTES_PER_BUCKET = 256 << 20
_MOST_BUCKETS = 4096


def bucket_of(ticker: str = "ticker", buckets: int = DEFAULT_BUCKETS) -> Column:
    """Bucket number of a ticker: a hash modulo ``buckets``."""
    return F.pmod(F.xxhash64(F.col(ticker)), F.lit(buckets)).cast("int")


def with_partitions(df: DataFrame, buckets: int, time_col: str | None) -> DataFrame:
    """Add the partition columns: ticker bucket, and year of ``time_col`` if given."""
    out = df.withColumn(BUCKET, bucket_of("ticker", buckets))
    if time_col is not None:
        out = out.withColumn(YEAR, F.year(_utc_date(df, time_col)))
    return out


def _utc_date(df: DataFrame, time_col: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone; a date as it is."""
    return F.col(time_col) if df.schema[time_col].dataType == DateType() else utc_date(time_col)


def _parts(time_col: str | None) -> list[str]:
    return [BUCKET] if time_col is None else [BUCKET, YEAR]


def buckets_for(content: DataFrame) -> int:
    """Buckets for a table that holds ``content``, by the size of the files it is read from."""
    leaves = content._jdf.queryExecution().optimizedPlan().collectLeaves()
    size = sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
    if size >= 1 << 62:  # some source does not know its size
        return DEFAULT_BUCKETS
    return min(max(1, math.ceil(size / BYTES_PER_BUCKET)), _MOST_BUCKETS)


def table_to_merge(spark: SparkSession, path: str, buckets: int | None) -> tuple[DataFrame | None, int]:
    """The stored table for a writer, stopped merges finished first, and its number of buckets."""
    _finish_stopped_merges(spark, path)
    stored = read_table(spark, path)
    if stored is None:
        return None, buckets or DEFAULT_BUCKETS
    kept = stored.schema["ticker"].metadata.get("buckets", buckets or DEFAULT_BUCKETS)
    if buckets not in (None, kept):
        raise ValueError(f"the table has {kept} buckets; merge with buckets={kept}")
    return stored, kept


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored table at ``path``, or ``None`` when nothing is stored there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        # The second class means a folder without data files, as an empty first batch leaves it.
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _write(df: DataFrame, path: str, parts: list[str]) -> None:
    (
        df.hint("rebalance", *parts)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(path)
    )


def _staging(spark: SparkSession, path: str):
    """The file system of a table, and the folder beside it where merges stage their content."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "__staged")
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()), folder


def _finish_stopped_merges(spark: SparkSession, path: str) -> None:
    """Replace the partitions of every merge that staged its content and then stopped."""
    files, folder = _staging(spark, path)
    if not files.exists(folder):
        return
    new = spark._jvm.org.apache.hadoop.fs.Path
    for status in files.listStatus(folder):
        staged = status.getPath()
        done = new(staged, "_DONE")
        if files.exists(new(staged, "_SUCCESS")) and not files.exists(done):
            content = spark.read.parquet(staged.toString())
            _write(content, path, [p for p in (BUCKET, YEAR) if p in content.columns])
            files.create(done).close()


def _partition_key(parts: list[str]) -> Column:
    return F.concat_ws(":", *[F.col(p).cast("string") for p in parts])


def _touched(df: DataFrame, parts: list[str]) -> list[str]:
    # At most buckets x years short strings reach the driver.
    return sorted(r[0] for r in df.select(_partition_key(parts)).distinct().collect())


def _only(touched: list[str], parts: list[str]) -> Column:
    """A filter on partition columns alone, so the scan lists only those partitions."""
    return _partition_key(parts).isin(touched)


def replace_partitions(
    spark: SparkSession, path: str, content: DataFrame, parts: list[str], buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Write ``content`` as the new content of the partitions it holds; safe against a stop at any point."""
    files, folder = _staging(spark, path)
    staged = f"{folder.toString()}/{uuid.uuid4().hex}"
    marked = content.withColumn("ticker", F.col("ticker").alias("ticker", metadata={"buckets": buckets}))
    marked.write.parquet(staged)
    _write(spark.read.parquet(staged), path, parts)
    new = spark._jvm.org.apache.hadoop.fs.Path
    # Without this file the rest is no complete content, so a stop during the deletion does no harm.
    files.delete(new(staged, "_SUCCESS"), False)
    files.delete(new(staged), True)
    return spark.read.schema(content.schema).parquet(path)


def store_table(
    spark: SparkSession, path: str, content: DataFrame, time_col: str | None = None, buckets: int | None = None
) -> DataFrame:
    """Replace the whole table at ``path`` with ``content``, laid out for later merges."""
    _finish_stopped_merges(spark, path)  # else the next merge would bring back what it had staged
    parts, buckets = _parts(time_col), buckets or buckets_for(content)
    marked = with_partitions(content, buckets, time_col).withColumn(
        "ticker", F.col("ticker").alias("ticker", metadata={"buckets": buckets})
    )
    writer = marked.hint("rebalance", *parts).write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*parts).parquet(path)
    return spark.read.schema(content.schema).parquet(path).select(*content.columns)


def refresh_sectors(spark: SparkSession, path: str, sectors: DataFrame, buckets: int | None = None) -> None:
    """Give all stored bars their ticker's current sector.

    Finding the changed tickers reads two columns; only their buckets are rewritten.
    """
    stored, buckets = table_to_merge(spark, path, buckets)
    if stored is None:
        return
    known = stored.select("ticker", BUCKET, F.col("sector").alias("_stored")).distinct()
    changed = attach_sector(known, sectors).where(~F.col("sector").eqNullSafe(F.col("_stored")))
    hit = [int(b) for b in _touched(changed, [BUCKET])]
    if hit:
        content = attach_sector(stored.where(F.col(BUCKET).isin(hit)).drop("sector"), sectors)
        replace_partitions(spark, path, content.select(*stored.columns), _parts("date"), buckets)


def merge_latest(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    keys: list[str],
    order_col: str = "ingested_at",
    buckets: int | None = None,
    time_col: str | None = None,
) -> DataFrame:
    """Merge ``batch`` into the table at ``path``, latest ``order_col`` per key.

    ``time_col`` (one of ``keys``) adds yearly partitions.  Returns the stored
    table without the partition columns.
    """
    parts = _parts(time_col)
    values = [c for c in batch.columns if c not in keys and c != order_col]
    columns = [*keys, order_col, *values]
    stored, buckets = table_to_merge(spark, path, buckets)
    incoming = with_partitions(latest_delivery(batch, keys, order_col, values), buckets, time_col)
    if stored is None:
        return replace_partitions(spark, path, incoming, parts, buckets).select(*columns)
    touched = _touched(incoming, parts)
    if not touched:
        return stored.select(*columns)
    current = stored.where(_only(touched, parts)).select(*columns, *parts)
    merged = latest_delivery(
        current.unionByName(incoming.select(*columns, *parts)), keys, order_col, [*values, *parts]
    )
    return replace_partitions(spark, path, merged, parts, buckets).select(*columns)


def silver_upsert(
    spark: SparkSession,
    silver_path: str,
    landed_batch: DataFrame,
    sectors: DataFrame,
    buckets: int | None = None,
) -> DataFrame:
    """Merge newly landed bars into stored silver; equals a full silver rebuild.

    Stored silver keeps ``ingested_at`` so that a later complete delivery
    replaces a bar and an earlier one never does; incomplete rows never reach
    the merge.  Returns silver's nine columns.
    """
    refresh_sectors(spark, silver_path, sectors, buckets)
    clean = clean_bars(landed_batch, keep_ingested_at=True)
    incoming = attach_sector(clean, sectors).select(*SILVER_COLUMNS, "ingested_at")
    merged = merge_latest(spark, silver_path, incoming, ["ticker", "date"], buckets=buckets, time_col="date")
    return merged.select(*SILVER_COLUMNS)


def gold_incremental_merge(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    landed_batch: DataFrame,
    sectors: DataFrame,
    periods: Periods = DEFAULT_PERIODS,
    buckets: int | None = None,
) -> DataFrame:
    """Merge a landed batch into silver, then bring gold up to date in place.

    For each ticker with new bars, ``since`` is its earliest new date: gold
    rows before it cannot change.  Rows from ``since`` on are recomputed
    from merged silver with the ``periods.halo`` preceding silver rows as
    context (a per-ticker group limit, not a scan of the whole series), and
    only the (bucket, year) partitions from ``since``'s year on are rewritten.
    Returns gold's 25 columns.
    """
    merged = silver_upsert(spark, silver_path, landed_batch, sectors, buckets)
    silver, silver_buckets = table_to_merge(spark, silver_path, buckets)
    if silver is None:  # no complete bar has landed yet
        return gold_from_silver(merged, periods).select(*GOLD_COLUMNS)
    refresh_sectors(spark, gold_path, sectors, buckets)
    stored, buckets = table_to_merge(spark, gold_path, buckets)
    parts = _parts("date")
    if stored is None:
        built = with_partitions(gold_from_silver(silver.select(*SILVER_COLUMNS), periods), buckets, "date")
        return replace_partitions(spark, gold_path, built, parts, buckets).select(*GOLD_COLUMNS)

    changes = (
        clean_bars(landed_batch)
        .groupBy("ticker")
        .agg(F.min("date").alias("_since"))
        .withColumn(BUCKET, bucket_of("ticker", silver_buckets))
    ).checkpoint(eager=True)
    buckets_hit = [int(b) for b in _touched(changes, [BUCKET])]
    if not buckets_hit:
        return stored.select(*GOLD_COLUMNS)
    since = changes.select("ticker", "_since")
    affected = silver.where(F.col(BUCKET).isin(buckets_hit)).select(*SILVER_COLUMNS).join(since, "ticker")
    tail = affected.where(F.col("date") >= F.col("_since"))
    touched = _touched(with_partitions(tail, buckets, "date"), parts)
    before = Window.partitionBy("ticker").orderBy(F.col("date").desc())
    context = (
        affected.where(F.col("date") < F.col("_since"))
        .withColumn("_back", F.row_number().over(before))
        .where(F.col("_back") <= F.lit(periods.halo))
        .drop("_back")
    )
    recomputed = gold_from_silver(tail.unionByName(context).drop("_since"), periods)
    fresh = (
        with_partitions(recomputed, buckets, "date")
        .join(since, "ticker")
        .where(F.col("date") >= F.col("_since"))
        .select(*GOLD_COLUMNS, *parts)
    )
    reached = stored.where(_only(touched, parts)).select(*GOLD_COLUMNS, *parts)
    kept = reached.join(since, "ticker", "left").where(F.col("_since").isNull() | (F.col("date") < F.col("_since")))
    content = kept.select(*GOLD_COLUMNS, *parts).unionByName(fresh)
    return replace_partitions(spark, gold_path, content, parts, buckets).select(*GOLD_COLUMNS)
