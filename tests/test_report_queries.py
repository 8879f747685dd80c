"""Report queries on the small stored tables against brute force."""

from collections import defaultdict

from surgescope.plans import traffic


def test_series_equal_grouped_points(spark, data_root):
    d = f"{data_root}/sf0.001"
    grouped = defaultdict(lambda: {"count": [], "prediction": [], "alert": []})
    for p in traffic.report_points(spark, d).collect():
        grouped[p.key][p.series].append((p.xaxis, p.yaxis))
    series = {r.key: r for r in traffic.report_series(spark, d).collect()}
    assert set(series) == set(grouped)
    for key, points in grouped.items():
        row = series[key]
        assert [tuple(p) for p in row.counts] == sorted(points["count"])
        assert [tuple(p) for p in row.predictions] == sorted(points["prediction"])
        assert [tuple(p) for p in row.alerts] == sorted(points["alert"])
    daily = defaultdict(list)
    for r in sorted(traffic.report_series_daily(spark, d).collect(), key=lambda r: (r.key, r.day_start_ms)):
        assert all(p.xaxis - p.xaxis % 86_400_000 == r.day_start_ms for p in r.counts)
        daily[r.key].append(r)
    for key, row in series.items():
        assert [p for part in daily[key] for p in part.counts] == row.counts
        assert [p for part in daily[key] for p in part.alerts] == row.alerts


def test_json_report_reads_back_as_series(spark, data_root):
    d = f"{data_root}/sf0.001"
    assert sorted(traffic.anomaly_report(spark, d).collect()) == sorted(traffic.report_series(spark, d).collect())
