"""Each list of each sector choice equals the single report with that filter."""

from pyspark.sql import functions as F

from marketlens.operators import reports, screens
from marketlens.operators.choices import ALL, dashboard_by_sector
from marketlens.plans import jobs


def single_reports(gold, sector, top_n):
    filtered = reports.filter_gold(gold, sector=None if sector == ALL else sector)
    snapshot = screens.latest_snapshot(filtered)
    lists = {
        "top_volatile": (reports.top_volatile(filtered, top_n), "avg_volatility_pct"),
        "extreme_moves": (reports.extreme_moves(filtered, top_n), "z_score"),
        "overbought": (screens.overbought(snapshot, top_n), "rsi"),
        "oversold": (screens.oversold(snapshot, top_n), "rsi"),
        "consistent_performers": (screens.consistent_performers(snapshot, top_n), "daily_return_pct"),
    }
    for name, (report, value) in lists.items():
        for position, row in enumerate(report.collect(), 1):
            yield name, position, row["ticker"], row["date"] if name == "extreme_moves" else None, row[value]
    headline = reports.overview(filtered).first()
    for name in ("avg_daily_return_pct", "daily_return_std_pct", "avg_volatility_pct"):
        yield name, 1, None, None, headline[name] or 0.0


def test_every_list_equals_its_single_report(spark, odd_dir):
    gold = jobs.gold(spark, odd_dir).checkpoint()
    found = {}
    for row in dashboard_by_sector(gold, top_n=3).collect():
        found.setdefault(row["choice"], set()).add(tuple(row)[1:])
    sectors = [row[0] for row in reports.distinct_sectors(gold).collect()]
    assert set(found) == {ALL, *sectors}
    for choice in [ALL, *sectors[:2], sectors[-1]]:
        assert found[choice] == set(single_reports(gold, choice, 3))


def test_no_rows_and_rows_without_a_sector(spark, odd_dir):
    gold = jobs.gold(spark, odd_dir).limit(50).withColumn("sector", F.lit(None).cast("string"))
    assert {row["choice"] for row in dashboard_by_sector(gold).collect()} == {ALL}
    assert dashboard_by_sector(gold.limit(0)).count() == 0
