"""Command-line entry: run the detection job on a table or a stream.

    python -m surgescope detect --input PATH --format parquet --output DIR \\
        [--key target_ip] [--time timestamp_ms] [--window "1 second"]
    python -m surgescope stream --input DIR --output DIR [--window ...]
        [--delay "0 seconds"] [--trigger "1 minute" | --once]

``detect`` writes the scored, counts, predictions and alerts tables under the
output folder. ``stream`` runs the streaming job with its checkpoint, sinks
and marker folder under the output folder; ``--once`` consumes what is
present, flushes the last windows and stops (for bounded input: after the
flush that job folder accepts no later events).
"""

from __future__ import annotations

import argparse

from surgescope.config import DetectorConfig
from surgescope.operators.binding import bind_events
from surgescope.plans.jobs import detect, write_outputs
from surgescope.session import build_session
from surgescope.sources.readers import read_events
from surgescope.streaming.jobs import StreamRun, detection_query, replay


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="surgescope", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("detect", "stream"):
        p = sub.add_parser(name)
        p.add_argument("--input", required=True, help="table path (detect) or folder (stream)")
        p.add_argument("--output", required=True, help="folder for the written tables")
        p.add_argument("--format", default="parquet", help="any format Spark reads")
        p.add_argument(
            "--schema",
            help='DDL schema of the input, e.g. "target_ip string, timestamp_ms long"; '
            "needed for formats without one (json, csv), else read from the files",
        )
        p.add_argument("--key", default="target_ip", help="column holding the detection key")
        p.add_argument("--time", default="timestamp_ms", help="epoch-ms, timestamp or timestamp_ntz column")
        p.add_argument("--window", default="1 second", help='window size, e.g. "1 second", "1 hour"')
        p.add_argument("--warmup-limit", type=int, default=DetectorConfig.warmup_limit)
        p.add_argument("--threshold-pct", type=float, default=DetectorConfig.threshold_pct)
    stream = sub.choices["stream"]
    stream.add_argument("--delay", default="0 seconds", help="watermark delay behind the largest event time")
    stream.add_argument("--trigger", default="1 minute", help="micro-batch interval")
    stream.add_argument(
        "--once",
        action="store_true",
        help="bounded input: consume what is present, flush the last windows and stop "
        "(the flush moves the watermark past all time, so this job folder takes no more input)",
    )
    return parser


def _schema(spark, args):
    if args.schema:
        return args.schema
    if args.format in ("json", "csv", "text"):
        raise SystemExit(f"--schema is required for {args.format} input")
    return spark.read.format(args.format).load(args.input).schema


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session()
    config = DetectorConfig(warmup_limit=args.warmup_limit, threshold_pct=args.threshold_pct)
    schema = _schema(spark, args)
    if args.command == "detect":
        events = read_events(spark, args.input, schema, args.format)
        write_outputs(spark, detect(events, args.key, args.time, args.window, config), args.output)
        return
    stream = read_events(spark, args.input, schema, args.format, streaming=True)
    run = StreamRun(args.output)
    writer = detection_query(spark, bind_events(stream, args.key, args.time), run, args.window, args.delay, config)
    if args.once:
        replay(spark, writer, run)
    else:
        writer.trigger(processingTime=args.trigger).start().awaitTermination()


if __name__ == "__main__":
    main()
