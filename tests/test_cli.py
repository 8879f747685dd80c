"""The command-line entry on small made-up tables."""

from surgescope.__main__ import main
from surgescope.sources.schemas import TRAFFIC


def test_detect_command_writes_the_three_outputs(spark, tmp_path):
    # made-up traffic: one address, twelve one-second windows, a jump at the end
    counts = [5] * 11 + [50]
    rows = [("s", "a", 1000 * w + j, 0) for w, c in enumerate(counts) for j in range(c)]
    source = str(tmp_path / "traffic")
    spark.createDataFrame(rows, TRAFFIC).write.parquet(source)
    out = str(tmp_path / "out")
    main(["detect", "--input", source, "--output", out])
    alerts = [tuple(r) for r in spark.read.parquet(out + "/alerts").collect()]
    assert alerts == [("a", 11000, 50)]
    assert spark.read.parquet(out + "/counts").count() == 12
    assert spark.read.parquet(out + "/predictions").count() == 12


def test_stream_command_once_flushes(spark, tmp_path):
    counts = [5] * 11 + [50]
    rows = [("s", "a", 1000 * w + j, 0) for w, c in enumerate(counts) for j in range(c)]
    source = str(tmp_path / "incoming")
    spark.createDataFrame(rows, TRAFFIC).coalesce(1).write.parquet(source)
    out = str(tmp_path / "job")
    main(["stream", "--input", source, "--output", out, "--once"])
    alerts = [(r.key, r.window_start_ms, r.window_count) for r in spark.read.parquet(out + "/sinks/alerts").collect()]
    assert alerts == [("a", 11000, 50)]
