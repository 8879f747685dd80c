"""Summaries of scored windows against brute force over collected rows."""

from itertools import groupby

from surgescope.operators import report, summaries
from surgescope.operators.detector import SCORED_COLUMNS, score
from test_detector import counts_frame, vector_rows


def scored_small(spark, *more):
    rows = vector_rows(gap_every=4) + [("lonely", 5000, 3), ("lonely", 6000, 9)]
    return score(counts_frame(spark, rows), columns=[*SCORED_COLUMNS, *more]).cache()


def test_episodes_match_runs(spark):
    scored = scored_small(spark, "episode_start_ms")
    expected = []
    rows = sorted(scored.collect(), key=lambda r: (r.key, r.n))
    for key, series in groupby(rows, key=lambda r: r.key):
        series = list(series)
        run = []
        for r in series + [None]:
            if r is not None and r.is_anomaly:
                run.append(r)
            elif run:
                counts = [x.window_count for x in run]
                expected.append(
                    (key, run[0].window_start_ms, run[-1].window_start_ms, len(run), max(counts), min(counts),
                     run[-1].n == series[-1].n)
                )
                run = []
    got = [tuple(r) for r in summaries.anomaly_episodes(scored).collect()]
    assert sorted(got) == sorted(expected)
    alerts = sum(1 for r in rows if r.is_alert)
    assert len(got) == alerts


def test_key_summary_laws_and_top_k(spark):
    scored = scored_small(spark)
    summary = summaries.key_summary(scored).cache()
    for r in summary.collect():
        if r.tested:
            assert r.alerts <= r.anomalies <= r.windows - 9
        else:
            assert r.alerts == 0
    top = summaries.top_alerting(summary, 3).collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    ordered = sorted(
        (r for r in summary.collect() if r.alerts > 0),
        key=lambda r: (-r.alerts, -r.anomalies, r.key.encode()),
    )[:3]
    assert [r.key for r in top] == [r.key for r in ordered]


def test_latest_window_and_untested(spark):
    rows = vector_rows() + [("lonely", 5000, 3), ("lonely", 6000, 9)]
    scored = score(counts_frame(spark, rows))
    latest = {r.key: r for r in summaries.latest_windows(scored).collect()}
    assert latest["lonely"].window_start_ms == 6000 and latest["lonely"].n == 2
    assert latest["lonely"].prediction == 3 and latest["lonely"].is_warmup
    untested = summaries.untested_keys(counts_frame(spark, rows)).collect()
    assert sorted((r.key, r.windows, r.events) for r in untested) == [
        ("key-0", 9, 2025),
        ("lonely", 2, 12),
    ]


def test_report_shapes_and_json_round_trip(spark, tmp_path):
    scored = scored_small(spark)
    points = report.report_points(scored).collect()
    assert all(p.yaxis is not None for p in points)
    series = report.report_series(scored).cache()
    for r in series.collect():
        assert [p.xaxis for p in r.counts] == [p.xaxis for p in r.predictions]
        assert [p.xaxis for p in r.counts] == sorted(p.xaxis for p in r.counts)
        assert r.alerts is not None
    assert [r.alerts for r in series.collect() if r.key == "lonely"] == [[]]
    daily = report.report_series(scored, 4000).collect()
    for r in series.collect():
        parts = sorted((d for d in daily if d.key == r.key), key=lambda d: d.day_start_ms)
        assert [p for d in parts for p in d.counts] == r.counts
        assert [p for d in parts for p in d.alerts] == r.alerts
    path = str(tmp_path / "report")
    report.write_report(series, path)
    assert sorted(report.read_report(spark, path).collect()) == sorted(series.collect())
    text = (next(tmp_path.glob("report/*.json"))).read_text()
    assert '"xaxis"' in text and '"yaxis"' in text


def test_aligning_stored_outputs_equals_timeline(spark):
    from surgescope.operators.outputs import alerts, counts_output, predictions

    scored = scored_small(spark)
    aligned = report.align_outputs(counts_output(scored), predictions(scored), alerts(scored))
    assert sorted(aligned.collect()) == sorted(report.timeline(scored).collect())
