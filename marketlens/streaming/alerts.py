"""Streaming spike and crash alerts on one-minute bars.

Minute bars, as stored by the minute-bar stream, are read as a second
stream.  ``applyInPandasWithState`` keeps, per ticker, the last close and
the returns of the last ``period`` bars -- a few numbers, however long the
series -- and scores each new bar with the gold z-score rule: the bar's
return against the mean and sample deviation of the non-NULL returns of the
current and ``period`` preceding bars.  Minute bars of a ticker arrive in
minute order (a minute is only emitted once final), so the scores equal the
batch computation.  Alerts go to a file sink: each is written once, also
across restarts.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from marketlens.streaming.common import run_available

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("minute", T.TimestampType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("bar_return", T.DoubleType()),
        T.StructField("z_score", T.DoubleType()),
        T.StructField("anomaly_flag", T.StringType()),
    ]
)
STATE_SCHEMA = T.StructType(
    [T.StructField("last_close", T.DoubleType()), T.StructField("recent", T.StringType())]
)
MINUTE_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("minute", T.TimestampType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("bars", T.LongType()),
    ]
)


def frame_zscore(frame: list[float | None], current: float | None) -> float | None:
    """z of ``current`` against the non-NULL values of ``frame`` (which ends with it).

    Mean is a running sum over the count; the deviation uses the running
    central-moment update, so a constant frame has exactly zero spread.
    """
    values = [v for v in frame if v is not None]
    if current is None or len(values) < 2:
        return None
    n, avg, m2, total = 0, 0.0, 0.0, 0.0
    for v in values:
        n += 1
        delta = v - avg
        delta_n = delta / n
        avg += delta_n
        m2 += delta * (delta - delta_n)
        total += v
    std = math.sqrt(m2 / (n - 1))
    if std == 0.0:
        return None
    return (current - total / n) / std


def score_ticker(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState, period: int, threshold: float
) -> Iterator[pd.DataFrame]:
    """State function: score one ticker's new minute bars and emit its alerts."""
    (ticker,) = key
    bars = pd.concat(list(batches)).sort_values("minute")
    if state.exists:
        last_close, recent = state.get
        recent = json.loads(recent)
    else:
        last_close, recent = None, []
    out = []
    for minute, close in zip(bars["minute"], bars["close"]):
        ret = None
        if last_close is not None and last_close != 0.0:
            ret = (close - last_close) / last_close
        frame = (recent + [ret])[-(period + 1):]
        z = frame_zscore(frame, ret)
        if z is not None and (z > threshold or z < -threshold):
            out.append((ticker, minute, close, ret, z, "SPIKE" if z > threshold else "CRASH"))
        recent = frame[-period:]
        last_close = close
    state.update((last_close, json.dumps(recent)))
    frame_out = pd.DataFrame(out, columns=[f.name for f in ALERT_SCHEMA.fields])
    yield frame_out.astype({"close": "float64", "bar_return": "float64", "z_score": "float64"})


def alerts_stream(minute_bars: DataFrame, period: int = 20, threshold: float = 2.0) -> DataFrame:
    """Streaming alerts from a streaming DataFrame of minute bars."""
    return minute_bars.groupBy("ticker").applyInPandasWithState(
        lambda key, it, state: score_ticker(key, it, state, period, threshold),
        ALERT_SCHEMA,
        STATE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )


def stream_anomaly_alerts(
    spark: SparkSession,
    minute_path: str,
    alerts_path: str,
    checkpoint: str,
    period: int = 20,
    threshold: float = 2.0,
    state_partitions: int | None = None,
) -> DataFrame:
    """Score stored minute bars as a stream; returns the stored alerts."""
    minutes = spark.readStream.schema(MINUTE_SCHEMA).parquet(minute_path)
    writer = (
        alerts_stream(minutes, period, threshold)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    run_available(writer, alerts_path, spark, state_partitions)
    return spark.read.schema(ALERT_SCHEMA).parquet(alerts_path)
