"""Event sources in several formats, always read with an explicit schema."""

import json

from surgescope.operators.binding import bind_events
from surgescope.operators.windows import window_counts
from surgescope.plans import traffic
from surgescope.sources.readers import read_events
from surgescope.sources.schemas import TRAFFIC


def test_json_and_csv_sources_bind_alike(spark, tmp_path):
    # made-up events: two for one address, one without a target
    rows = [("10.0.0.9", "10.0.0.1", 1500, 1501), ("10.0.0.9", "10.0.0.1", 1999, 2000), ("x", None, 5, 6)]
    jdir = tmp_path / "json"
    jdir.mkdir()
    (jdir / "part.json").write_text(
        "\n".join(json.dumps(dict(zip(TRAFFIC.fieldNames(), r))) for r in rows) + "\n"
    )
    cdir = tmp_path / "csv"
    cdir.mkdir()
    (cdir / "part.csv").write_text("\n".join(",".join("" if v is None else str(v) for v in r) for r in rows) + "\n")
    expected = [("10.0.0.1", 1000, 2)]
    for fmt, folder in (("json", jdir), ("csv", cdir)):
        df = read_events(spark, str(folder), TRAFFIC, fmt=fmt)
        assert df.schema == TRAFFIC
        assert [tuple(r) for r in window_counts(bind_events(df)).collect()] == expected
    stream = read_events(spark, str(jdir), TRAFFIC, fmt="json", streaming=True)
    assert stream.isStreaming and bind_events(stream).columns == ["key", "ts_ms"]


def test_a_period_reads_no_later_events(spark, data_root, capsys):
    traffic.alerts_in_period(spark, f"{data_root}/sf0.001", end_ms=1772582400000).explain("formatted")
    assert "LessThan(timestamp_ms,1772582400000)" in capsys.readouterr().out
