"""Dashboard page, detailed report, ad hoc SQL, command entry and reshaping."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from marketlens.operators import reports, screens
from marketlens.plans import bundles, jobs
from marketlens.plans.adhoc import adhoc_query
from marketlens.plans.cli import run
from marketlens.sources.frames import read_ticker_folders, union_ticker_frames, write_ticker_folders
from marketlens.sources.layers import scratch_dir
from marketlens.sources.wide import ticker_from_prefix, wide_to_long


@pytest.fixture(scope="module")
def gold(spark, sf001):
    return jobs.gold(spark, sf001).cache()


def sections(df):
    out = {}
    for r in df.collect():
        out.setdefault(r["section"], []).append(json.loads(r["payload"]))
    return out


def test_dashboard_sections_equal_single_queries(gold):
    page = sections(bundles.dashboard_page(gold, sector="Banking"))
    assert set(page) >= {"tickers", "sectors", "overview", "date_span", "top_volatile", "sector_performance",
                         "extreme_moves"}
    filtered = reports.filter_gold(gold, sector="Banking")
    assert page["overview"][0]["rows"] == reports.overview(filtered).first()["rows"]
    assert len(page["tickers"]) == reports.distinct_tickers(gold).count()
    assert sorted(r["ticker"] for r in page["top_volatile"]) == sorted(
        r["ticker"] for r in reports.top_volatile(filtered).collect()
    )
    assert len(page.get("overbought", [])) == screens.overbought(screens.latest_snapshot(filtered)).count()


def test_detailed_report_sections(gold):
    rep = sections(bundles.detailed_report(gold))
    assert rep["valid_row_count"][0]["records"] == reports.valid_row_count(gold).first()["records"]
    assert len(rep["top_sectors"]) == 5 and len(rep["top_zscores"]) == 20
    counts = {r["anomaly_flag"]: r["records"] for r in rep["anomaly_counts"]}
    assert sum(counts.values()) == gold.count()


def test_adhoc_query_caps_rows(spark, gold):
    out = adhoc_query(spark, gold, "SELECT * FROM {gold}", sector="Banking", limit=7)
    assert out.count() == 7
    default = adhoc_query(spark, gold)
    assert default.columns == ["sector", "avg_volatility"]
    params = adhoc_query(spark, gold, "SELECT count(*) AS n FROM {gold} WHERE ticker = :t", args={"t": "nobody"})
    assert params.first()["n"] == 0


def test_command_entry_flags(spark, sf001):
    root = scratch_dir(spark, "t_cli")
    gold = run(spark, sf001, root, env={})
    assert gold.count() > 0
    totals = run(spark, sf001, root, env={"MARKETLENS_CLOSE_TOTALS": "1", "MARKETLENS_DETAILED_REPORT": "1"})
    assert totals.columns == ["ticker", "sum_close", "sector"]
    report = run(spark, sf001, root, env={"MARKETLENS_DETAILED_REPORT": "yes"})
    assert report.columns == ["section", "position", "payload"]


def test_wide_to_long_keeps_nan_rows(spark):
    wide = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1), 1.0, 2.0, float("nan"), float("nan"))],
        "bar_time timestamp, ab_cd_ns__open double, ab_cd_ns__close double, zz_bo__open double, zz_bo__close double",
    )
    rows = {r["ticker"]: r for r in wide_to_long(wide).collect()}
    assert set(rows) == {"AB_CD.NS", "ZZ.BO"}
    assert rows["AB_CD.NS"]["open"] == 1.0 and rows["AB_CD.NS"]["high"] is None
    assert rows["ZZ.BO"]["close"] != rows["ZZ.BO"]["close"]
    assert ticker_from_prefix("hitubabi_bo") == "HITUBABI.BO"


def test_union_fills_missing_columns(spark):
    a = spark.createDataFrame([(dt.datetime(2024, 1, 1), 1.0, 1.0)], "bar_time timestamp, close double, adj_close double")
    b = spark.createDataFrame([(2.0, dt.datetime(2024, 1, 2))], "close double, bar_time timestamp")
    out = union_ticker_frames([("A", a), ("B", b), ("B", b)])
    rows = sorted(out.collect(), key=lambda r: (r["ticker"], r["bar_time"]))
    assert [r["ticker"] for r in rows] == ["A", "B", "B"]
    assert rows[1]["adj_close"] is None and rows[1]["close"] == 2.0
    assert out.columns[-2:] == ["ticker", "ingested_at"]
    assert out.where(F.col("open").isNull()).count() == 3


def test_many_ticker_tables_are_stacked_in_one_scan(spark, tmp_path):
    names = ["", "007", "A/B=c d", "NULL", *(f"T{i}" for i in range(40))]
    bars = spark.createDataFrame([(float(i), n) for i, n in enumerate(names)] * 2, "close double, ticker string")
    write_ticker_folders(bars, str(tmp_path / "tables"))
    out = union_ticker_frames([read_ticker_folders(spark, str(tmp_path / "tables"), bars.drop("ticker").schema)])
    assert sorted((r.close, r.ticker) for r in out.collect()) == sorted([(float(i), n) for i, n in enumerate(names)] * 2)
    assert len(out._jdf.queryExecution().optimizedPlan().collectLeaves().toList().mkString("\n").splitlines()) == 1


def test_max_drawdown_on_built_series(spark):
    from marketlens.operators.reports import max_drawdown

    d0 = dt.date(2024, 1, 1)
    rows = [("A", d0 + dt.timedelta(days=i), c) for i, c in enumerate([10.0, 12.0, 9.0, 12.0, 6.0, 8.0])]
    rows += [("B", d0 + dt.timedelta(days=i), c) for i, c in enumerate([1.0, 2.0, 3.0])]
    rows += [("Z", d0 + dt.timedelta(days=i), c) for i, c in enumerate([0.0, 0.0])]
    df = spark.createDataFrame(rows, "ticker string, date date, close double")
    out = {r["ticker"]: r for r in max_drawdown(df).collect()}
    assert out["A"]["max_drawdown"] == pytest.approx(-0.5)
    assert (out["A"]["peak_date"], out["A"]["trough_date"]) == (d0 + dt.timedelta(days=3), d0 + dt.timedelta(days=4))
    assert out["B"]["max_drawdown"] == 0.0 and out["B"]["trough_date"] == d0
    assert out["Z"]["max_drawdown"] is None and out["Z"]["trough_date"] is None


def test_refresh_after_a_stop_leaves_whole_layers(spark, sf001):
    from marketlens.plans.layers import LayerPaths, full_refresh
    from marketlens.sources.layers import write_layer

    root = scratch_dir(spark, "t_restart")
    paths = LayerPaths(root)
    # made-up leftovers of a stopped run: a stray part file in silver, no gold yet
    stray = spark.createDataFrame([("STRAY", 1.0)], "ticker string, close double")
    write_layer(stray, paths.silver)
    first = full_refresh(spark, f"{sf001}/bars_daily.parquet", f"{sf001}/sector_map.parquet", root)
    n = first.count()
    again = full_refresh(spark, f"{sf001}/bars_daily.parquet", f"{sf001}/sector_map.parquet", root)
    assert again.count() == n == jobs.gold(spark, sf001).count()
    assert spark.read.parquet(paths.silver).where(F.col("ticker") == "STRAY").count() == 0
    assert spark.read.parquet(paths.bronze).count() == spark.read.parquet(f"{sf001}/bars_daily.parquet").count()


def test_sector_index_series_on_built_rows(spark):
    from marketlens.operators.reports import sector_index_series

    d0 = dt.date(2024, 1, 1)
    rows = [
        ("A", d0, "S", None), ("B", d0, "S", None),
        ("A", d0 + dt.timedelta(days=1), "S", 0.10), ("B", d0 + dt.timedelta(days=1), "S", -0.10),
        ("A", d0 + dt.timedelta(days=2), "S", 0.10), ("B", d0 + dt.timedelta(days=2), "S", 0.30),
        ("C", d0 + dt.timedelta(days=2), None, 0.50),
    ]
    df = spark.createDataFrame(rows, "ticker string, date date, sector string, daily_return double")
    out = [tuple(r) for r in sector_index_series(df).orderBy("date").collect()]
    assert [r[1] for r in out] == [d0 + dt.timedelta(days=1), d0 + dt.timedelta(days=2)]
    assert out[0][2:4] == (2, 0.0) and out[0][4] == pytest.approx(100.0)
    assert out[1][3] == pytest.approx(0.2) and out[1][4] == pytest.approx(120.0)


def test_reports_need_stored_layers(spark):
    root = scratch_dir(spark, "t_cli_empty")
    with pytest.raises(FileNotFoundError):
        run(spark, "unused", root, env={"MARKETLENS_DETAILED_REPORT": "1"})


def test_stored_page_keeps_null_fields_and_rankings(spark, gold):
    path = f"{scratch_dir(spark, 't_page')}/page"
    bundles.dashboard_page(gold).write.parquet(path)
    page = spark.read.parquet(path)
    ranked = lambda name: [
        json.loads(r["payload"]) for r in page.where(F.col("section") == name).orderBy("position").collect()
    ]
    assert [r["ticker"] for r in ranked("top_volatile")] == [r["ticker"] for r in reports.top_volatile(gold).collect()]
    assert [r["ticker"] for r in ranked("tickers")] == [r["ticker"] for r in reports.distinct_tickers(gold).collect()]
    performance = ranked("sector_performance")
    assert [r["sector"] for r in performance] == [r["sector"] for r in reports.sector_performance(gold).collect()]
    assert None in [r["sector"] for r in performance]


def test_refresh_of_a_watchlist_and_its_dashboard(spark, sf001):
    from marketlens.plans.cli import stored_dashboard
    from marketlens.plans.layers import full_refresh

    listed = [r[0] for r in jobs.gold(spark, sf001).select("ticker").distinct().orderBy("ticker").limit(3).collect()]
    tables = (f"{sf001}/bars_daily.parquet", f"{sf001}/sector_map.parquet")
    root = scratch_dir(spark, "t_watchlist")
    gold = full_refresh(spark, *tables, root, tickers=[*listed, listed[0], "NOBODY"])
    assert gold.exceptAll(jobs.gold(spark, sf001)).isEmpty()
    assert {r[0] for r in gold.select("ticker").distinct().collect()} == set(listed)
    page = sections(stored_dashboard(spark, root, ticker=listed[1], top_n=1))
    assert [r["ticker"] for r in page["top_volatile"]] == [listed[1]] and len(page["tickers"]) == 3
