"""Every report on a few rows whose results are worked out by hand."""

import datetime as dt

import pytest

from marketlens.operators import reports, screens
from marketlens.operators.cleaning import attach_sector
from marketlens.schemas import LANDED_BARS, REPORT_COLUMNS, SECTOR_MAP
from marketlens.sources.landed import select_universe

D1, D2, D3 = (dt.date(2024, 1, day) for day in (1, 2, 3))
COLUMNS = (
    "ticker string, date date, sector string, close double, daily_return double, volatility_20 double, "
    "price_change double, rsi double, z_score double, anomaly_flag string"
)
ROWS = [
    # A's first bar has no return; B has no sector; C's last day is not the latest date; "" is no sector to choose.
    ("A", D1, "IT", 10.0, None, None, 0.01, None, None, "NORMAL"),
    ("A", D2, "IT", 11.0, 0.10, 0.02, 0.03, 70.004, 2.5, "SPIKE"),
    ("A", D3, "IT", 11.0, 0.02, 0.024, -0.01, 70.006, 1.0, "NORMAL"),
    ("B", D2, None, 20.0, -0.05, 0.04, 0.00, 29.994, -3.0, "CRASH"),
    ("B", D3, None, 19.0, -0.01, 0.06, 0.02, 29.996, None, "NORMAL"),
    ("C", D2, "Energy", 5.0, 0.04, 0.01, 0.04, 90.0, 2.1, "SPIKE"),
    ("d ", D3, "", 1.0, 0.01, 0.01, 0.00, 10.0, 0.5, None),
]


@pytest.fixture(scope="module")
def gold(spark):
    return spark.createDataFrame(ROWS, COLUMNS).checkpoint()


def rows(df, *columns):
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def near(expected):
    return [tuple(pytest.approx(v) if isinstance(v, float) else v for v in row) for row in expected]


def test_filter_choices(gold):
    assert rows(reports.distinct_tickers(gold)) == [("A",), ("B",), ("C",), ("d ",)]
    assert rows(reports.distinct_sectors(gold)) == [("Energy",), ("IT",)]
    assert rows(reports.filter_gold(gold, "A", "IT"), "date") == [(D1,), (D2,), (D3,)]
    assert rows(reports.filter_gold(gold, "A", "Energy")) == [] and reports.filter_gold(gold).count() == 7


def test_headline_numbers(gold):
    only_a = reports.filter_gold(gold, "A")
    # Returns 0.10 and 0.02: mean 0.06, deviation 0.08 / sqrt(2); volatilities 0.02 and 0.024.
    assert rows(reports.overview(only_a)) == near([(3, 3, 6.0, 5.66, 2.2)])
    assert rows(reports.overview(gold.limit(0))) == [(0, 0, None, None, None)]
    assert rows(reports.date_span(gold)) == [(D1, D3)]


def test_sector_reports(gold):
    performance = rows(reports.sector_performance(gold))
    assert performance == near(
        [("IT", 6.0, 2.2, 1.0, 3), ("Energy", 4.0, 1.0, 4.0, 1), ("", 1.0, 1.0, 0.0, 1), (None, -3.0, 5.0, 1.0, 2)]
    )
    assert rows(reports.sector_volatility(gold)) == near([(None, 0.05), ("IT", 0.022), ("", 0.01), ("Energy", 0.01)])
    assert rows(reports.sector_avg_return(gold)) == near([("", 0.01, 1), ("Energy", 0.04, 1), ("IT", 0.06, 2)])
    assert rows(reports.top_sectors(gold, 2), "sector") == [("IT",), ("Energy",)]
    assert rows(reports.bottom_sectors(gold, 2), "sector") == [("",), ("Energy",)]
    assert rows(reports.valid_row_count(gold)) == [(4,)]


def test_ticker_rankings(gold):
    assert rows(reports.top_volatile(gold, 3)) == near([("B", 5.0, -3.0, 2), ("A", 2.2, 6.0, 3), ("C", 1.0, 4.0, 1)])
    assert rows(reports.ticker_avg_return(gold, 2)) == near([("A", 0.06, 2), ("C", 0.04, 1)])


def test_extreme_bars(gold):
    signed = rows(reports.extreme_moves(gold, 1), "ticker", "z_score", "anomaly_flag")
    assert signed == [("A", 2.5, "SPIKE"), ("C", 2.1, "SPIKE"), ("B", -3.0, "CRASH")]
    assert rows(reports.extreme_moves_by_magnitude(gold, 1), "ticker") == [("B",), ("A",), ("C",)]
    assert rows(reports.anomaly_counts(gold)) == [("NORMAL", 3), ("SPIKE", 2), ("CRASH", 1)]
    assert rows(reports.top_zscores(gold, 3), "z_score", "ticker") == [(2.5, "A"), (2.1, "C"), (1.0, "A")]


def test_screens_use_one_latest_date_and_rounded_values(gold):
    latest = screens.latest_snapshot(gold)
    assert sorted(rows(latest, "ticker", "date")) == [("A", D3), ("B", D3), ("d ", D3)]
    # 70.006 rounds to 70.01, above 70; 29.996 rounds to 30.00, not below 30.
    assert rows(screens.overbought(latest)) == near([("A", "IT", 70.01, 2.0)])
    assert rows(screens.oversold(latest)) == near([("d ", "", 10.0, 1.0)])
    assert rows(screens.consistent_performers(latest)) == near([("A", "IT", 2.4, 2.0), ("d ", "", 1.0, 1.0)])
    day_before = screens.latest_snapshot(gold.where("date < '2024-01-03'"))
    assert rows(screens.overbought(day_before), "ticker") == [("C",)]  # 70.004 rounds to 70.00


def test_samples(gold):
    assert sorted(rows(reports.sample_per_bucket(gold, 1), "ticker", "date")) == [("A", D1), ("B", D2), ("C", D2), ("d ", D3)]
    preview = reports.preview(gold, 4)
    assert preview.columns == list(REPORT_COLUMNS)
    assert rows(preview, "ticker", "date") == [("A", D1), ("A", D2), ("A", D3), ("B", D2)]


def landed(spark):
    day = lambda d: dt.datetime(2024, 1, d, tzinfo=dt.timezone.utc)
    bars = [("A", 1, 10.0), ("A", 1, 10.0), ("A", 2, None), ("B", 2, float("nan")), ("B", 3, 1.0), ("a", 2, 5.0), (None, 2, 7.0)]
    return spark.createDataFrame([(day(d), 1.0, 1.0, 1.0, c, 1.0, 1.0, t, day(d)) for t, d, c in bars], LANDED_BARS)


def test_close_totals_count_copies_and_keep_nan(spark):
    sectors = spark.createDataFrame([("A", "IT")], SECTOR_MAP)
    found = {r["ticker"]: (r["sum_close"], r["sector"]) for r in attach_sector(reports.close_totals(landed(spark)), sectors).collect()}
    assert found["A"] == (20.0, "IT") and found["a"] == (5.0, None) and set(found) == {"A", "B", "a"}
    assert found["B"][0] != found["B"][0]  # NaN


def test_universe_keeps_bars_as_landed_within_the_dates(spark):
    members = spark.createDataFrame([("U", "A"), ("U", "A"), ("U", "B"), ("V", "a")], "universe string, ticker string")
    found = rows(select_universe(landed(spark), members, "U", "2024-01-01", "2024-01-03"), "ticker", "close")
    assert sorted((ticker, str(close)) for ticker, close in found) == [("A", "10.0"), ("A", "10.0"), ("A", "None"), ("B", "nan")]
