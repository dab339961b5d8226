"""Groups of tickers that repeatedly spike or crash on the same days.

A group is *closed* when no further ticker shares all its joint dates, so each set of
joint dates is listed once, with all tickers that share it.  The search is dealt out by
ticker: the task of a ticker sees only that ticker's flagged dates and finds the closed
groups in which it comes first.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SCHEMA = "anomaly_flag string, tickers array<string>, joint_dates long"


def closed_groups(first: str, dates: list[frozenset[str]], least: int) -> Iterator[tuple[list[str], int]]:
    """Closed groups of two or more whose smallest ticker is ``first``, with their number of joint dates.

    ``dates`` holds the tickers flagged on each date of ``first``.  A group is extended by
    one larger ticker at a time and then closed; if that brings in a ticker smaller than
    the one added, the same group is found from there instead.
    """
    if len(dates) < least:
        return
    days: dict[str, int] = {}  # the dates of each ticker, as the bits of a number
    for i, together in enumerate(dates):
        for ticker in together:
            days[ticker] = days.get(ticker, 0) | 1 << i
    order = sorted(days, key=str.encode)
    number = {ticker: i for i, ticker in enumerate(order)}

    def closure(shared: int) -> list[str]:
        return [ticker for ticker in order if days[ticker] & shared == shared]

    todo = [((1 << len(dates)) - 1, number[first])]
    while todo:
        shared, added = todo.pop()
        group = closure(shared)
        if number[group[0]] < number[first]:
            continue  # belongs to a smaller ticker, as do all groups that extend it
        members = set(group)
        if len(group) > 1:
            yield group, shared.bit_count()
        for ticker in order[added + 1 :]:
            if ticker in members:
                continue
            narrower = shared & days[ticker]
            if narrower.bit_count() < least:
                continue
            # Found here only if closing brings in no earlier ticker that is not yet in the group.
            if all(days[t] & narrower != narrower for t in order[: number[ticker]] if t not in members):
                todo.append((narrower, number[ticker]))


def joint_moves(gold: DataFrame, min_dates: int = 3) -> DataFrame:
    """``anomaly_flag``, ``tickers`` (ascending) and ``joint_dates`` of every closed group.

    Spikes and crashes are treated apart.  Groups have two tickers or more and at least
    ``min_dates`` joint dates.  A ticker's own flagged dates, a few per cent of its history,
    are all that one task holds at a time.
    """
    flagged = gold.where("anomaly_flag <> 'NORMAL' and ticker is not null").select("anomaly_flag", "date", "ticker").distinct()
    often = flagged.groupBy("anomaly_flag", "ticker").count().where(F.col("count") >= min_dates).drop("count")
    days = flagged.join(often, ["anomaly_flag", "ticker"]).groupBy("anomaly_flag", "date").agg(F.collect_list("ticker").alias("together"))
    seeds = days.where(F.size("together") > 1).select("anomaly_flag", F.explode("together").alias("ticker"), "together")

    def search(key: tuple[str, str], rows: pd.DataFrame) -> pd.DataFrame:
        found = closed_groups(key[1], [frozenset(together) for together in rows["together"]], min_dates)
        return pd.DataFrame([(key[0], group, count) for group, count in found], columns=["anomaly_flag", "tickers", "joint_dates"])

    return seeds.groupBy("anomaly_flag", "ticker").applyInPandas(search, _SCHEMA)
