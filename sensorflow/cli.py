"""Command line: run any job with paths, topics and connection options.

    python -m sensorflow.cli run coldest_per_event_window --base DIR --out OUT
    python -m sensorflow.cli ingest --lines IN --readings OUT --quarantine BAD --checkpoint CK
    python -m sensorflow.cli jump-alerts --lines IN --out OUT --checkpoint CK
    python -m sensorflow.cli hash --lines IN --client-factory mymodule:make_client

``run`` evaluates a batch job over the tables in ``--base`` and writes its
result; the other commands are the streaming and writing jobs.  Client,
connection and statement executors are named as ``module:function``.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import DataFrame

from .jobs import alerts, cleaning, custom, ingest, lateness, lines, outputs, rolling, routing, sinks, streams as stream_jobs, tables, windows
from .session import get_session
from .streaming import jobs as streams

JOB_MODULES = [alerts, cleaning, custom, ingest, lateness, lines, rolling, routing, sinks, stream_jobs, tables, windows]


def batch_job(name: str):
    """The batch job ``name`` (a function of spark and the input folder)."""
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise SystemExit(f"no job named {name}")


def _write(df: DataFrame, out: str, fmt: str) -> None:
    df.write.mode("overwrite").format(fmt).save(out)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sensorflow")
    parser.add_argument("--master", default=None)
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("run", help="run a batch job over a folder of input tables")
    p.add_argument("job")
    p.add_argument("--base", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--format", default="parquet")

    p = sub.add_parser("ingest", help="stream reading lines into readings and a quarantine")
    for a in ("--lines", "--readings", "--quarantine", "--checkpoint"):
        p.add_argument(a, required=True)
    p.add_argument("--continuous", action="store_true", help="keep running instead of stopping at the end")

    p = sub.add_parser("jump-alerts", help="restartable stream of temperature jump alerts")
    for a in ("--lines", "--out", "--checkpoint"):
        p.add_argument(a, required=True)
    p.add_argument("--threshold", type=float, default=10.0)
    p.add_argument("--continuous", action="store_true")

    p = sub.add_parser("word-count-stream", help="running word counts of a text-line stream")
    for a in ("--text", "--out", "--checkpoint"):
        p.add_argument(a, required=True)

    p = sub.add_parser("branches", help="high and low readings to two outputs from one read")
    p.add_argument("--lines", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--labels", action="store_true", help="write high, low and all labels instead")

    p = sub.add_parser("lateness", help="coldest reading per window with late re-firing and a side output")
    for a in ("--lines", "--out", "--side-out"):
        p.add_argument(a, required=True)

    p = sub.add_parser("window-sums", help="processing-time window sums and their (empty) late output")
    for a in ("--lines", "--out", "--late-out"):
        p.add_argument(a, required=True)

    p = sub.add_parser("export-csv", help="one sensor's readings as headerless CSV")
    p.add_argument("--lines", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--sensor", default="sensor_6")

    p = sub.add_parser("hash", help="latest temperature per sensor into a hash")
    p.add_argument("--lines", required=True)
    p.add_argument("--client-factory", required=True)
    p.add_argument("--name", default="sensor_temp")

    p = sub.add_parser("documents", help="one document per reading into a search index")
    p.add_argument("--lines", required=True)
    p.add_argument("--client-factory", required=True)
    p.add_argument("--index", default="sensor")
    p.add_argument("--type", default="readingdata")

    p = sub.add_parser("upsert", help="latest temperature per sensor upserted into a database table")
    for a in ("--lines", "--url", "--executor"):
        p.add_argument(a, required=True)
    p.add_argument("--table", default="sensor_temp")
    p.add_argument("--staging", default="sensor_temp_staging")
    p.add_argument("--properties", default="{}", help="JSON object of JDBC properties")

    p = sub.add_parser("upsert-stream", help="restartable stream of each sensor's latest temperature into a database table")
    for a in ("--lines", "--url", "--executor", "--checkpoint"):
        p.add_argument(a, required=True)
    p.add_argument("--table", default="sensor_temp")
    p.add_argument("--staging", default="sensor_temp_staging")
    p.add_argument("--ledger", default="applied_batches")
    p.add_argument("--properties", default="{}", help="JSON object of JDBC properties")
    p.add_argument("--continuous", action="store_true")

    for name, helptext in (("relay-text", "topic readings as text to another topic"),
                           ("relay-csv", "one sensor's topic readings as CSV to another topic"),
                           ("ingest-topic", "topic readings into a table and a quarantine"),
                           ("topic-upsert", "topic readings upserted into a database table per batch")):
        p = sub.add_parser(name, help=helptext)
        p.add_argument("--bootstrap-servers", required=True)
        p.add_argument("--checkpoint", required=True)
        p.add_argument("--source-topic", default="sensor")
        p.add_argument("--starting-offsets", default="latest", help="where a new query begins: latest or earliest")
        p.add_argument("--sink-topic", default="sinktest")
        p.add_argument("--sensor", default="sensor_6")
        p.add_argument("--out")
        p.add_argument("--quarantine")
        p.add_argument("--url")
        p.add_argument("--executor")
        p.add_argument("--table", default="sensor_temp")
        p.add_argument("--staging", default="sensor_temp_staging")
        p.add_argument("--properties", default="{}")

    args = parser.parse_args(argv)
    spark = get_session(args.master)
    cmd = args.command
    if cmd == "run":
        _write(batch_job(args.job)(spark, args.base), args.out, args.format)
    elif cmd == "ingest":
        streams.start_ingest_lines(spark, args.lines, args.readings, args.quarantine, args.checkpoint,
                                   available_now=not args.continuous).awaitTermination()
    elif cmd == "jump-alerts":
        streams.start_resumable_jump_alert(spark, args.lines, args.out, args.checkpoint, args.threshold,
                                           available_now=not args.continuous).awaitTermination()
    elif cmd == "word-count-stream":
        streams.start_word_count(spark, args.text, args.out, args.checkpoint).awaitTermination()
    elif cmd == "branches":
        (outputs.write_labels if args.labels else outputs.write_branches)(spark, args.lines, args.out)
    elif cmd == "lateness":
        outputs.write_coldest_with_lateness(spark, args.lines, args.out, args.side_out)
    elif cmd == "window-sums":
        outputs.write_window_sums(spark, args.lines, args.out, args.late_out)
    elif cmd == "export-csv":
        outputs.export_csv(spark, args.lines, args.out, args.sensor)
    elif cmd == "hash":
        outputs.write_latest_hash(spark, args.lines, args.client_factory, args.name)
    elif cmd == "documents":
        outputs.index_documents(spark, args.lines, args.client_factory, args.index, args.type)
    elif cmd == "upsert":
        outputs.upsert_latest(spark, args.lines, args.url, args.executor, args.table, args.staging,
                              json.loads(args.properties))
    elif cmd == "upsert-stream":
        outputs.upsert_stream(spark, args.lines, args.url, args.executor, args.checkpoint, args.table, args.staging, args.ledger,
                              json.loads(args.properties), available_now=not args.continuous).awaitTermination()
    elif cmd == "relay-text":
        outputs.relay_text(spark, args.bootstrap_servers, args.checkpoint, args.source_topic,
                           args.sink_topic, args.starting_offsets).awaitTermination()
    elif cmd == "relay-csv":
        outputs.relay_csv(spark, args.bootstrap_servers, args.checkpoint, args.sensor, args.source_topic,
                          args.sink_topic, args.starting_offsets).awaitTermination()
    elif cmd == "ingest-topic":
        outputs.ingest_topic(spark, args.bootstrap_servers, args.out, args.quarantine, args.checkpoint,
                             args.source_topic, args.starting_offsets).awaitTermination()
    elif cmd == "topic-upsert":
        outputs.topic_upsert(spark, args.bootstrap_servers, args.url, args.executor, args.checkpoint, args.table,
                             args.staging, args.source_topic, json.loads(args.properties),
                             starting_offsets=args.starting_offsets).awaitTermination()


if __name__ == "__main__":
    main()
