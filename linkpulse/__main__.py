"""Command-line entry point: ``python -m linkpulse <command>``, or this module under ``spark-submit``.

Commands:

* ``report``  the three period answers (or the per-link summary) for a
  period, over stored tables or a streaming ingest's tables, printed or
  written as Parquet;
* ``ingest``  stream a topic folder (or Kafka topic) into the raw positions and
  link statistics tables until interrupted;
* ``replay``  stage the trajectory log and publish it to a topic folder,
  chunk by chunk, at a limited rate; rerunning resumes after the last
  published chunk;
* ``compact`` fold the streaming statistics change table into a compaction.

The session comes from ``spark-submit`` settings when present; ``--master``
only matters for local runs.
"""

from __future__ import annotations

import argparse
from datetime import datetime, timezone

from linkpulse.functions.timefmt import Period, parse_period_bound
from linkpulse.plans import period_jobs
from linkpulse.session import build_session
from linkpulse.sources import tables
from linkpulse.sources.topic import kafka_options, stream_kafka_messages, stream_messages
from linkpulse.streaming import ingest as I
from linkpulse.streaming import replay as R


def _report(spark, args) -> None:
    period = Period.of(args.start, args.end)
    if args.ingest_root:
        result = period_jobs.period_report_on_ingest(spark, args.ingest_root, period)
    elif args.summary:
        result = period_jobs.period_link_summary(spark, args.data, period)
    else:
        result = period_jobs.period_report(spark, args.data, period)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        print(*result.columns, sep="\t")
        for row in result.orderBy("link").toLocalIterator():
            print(*row, sep="\t")


def _ingest(spark, args) -> None:
    if args.kafka:
        messages = stream_kafka_messages(spark, **kafka_options(args.kafka, args.topic_name, max_offsets_per_trigger=args.max_per_trigger))
    else:
        messages = stream_messages(spark, args.topic, args.max_files)
    layout = I.IngestLayout(args.root)
    trigger = {"processingTime": f"{args.every} seconds"}
    queries = I.start_ingest(messages, layout, trigger=trigger, state_partitions=args.state_partitions)
    I.run_until_interrupted(spark, queries)


def _replay(spark, args) -> None:
    start = parse_period_bound(args.start) if args.start else datetime.now(timezone.utc).replace(microsecond=0)
    log = tables.vehicle_log(spark, args.data)
    staging = R.stage_replay(log, args.staging, start, ticks_per_chunk=args.ticks_per_chunk)
    published = R.publish_replay(
        spark, staging, args.topic, speedup=args.speedup, chunk_seconds=args.ticks_per_chunk * R.DEFAULT_STEP
    )
    print(f"published {published} chunk(s) to {args.topic}")


def _compact(spark, args) -> None:
    folder = I.compact_changes(spark, f"{args.root}/link_stats_changes", args.compacted)
    print(folder or "nothing new to compact")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="linkpulse", description="Road-traffic telemetry jobs on Spark: period reports, replay, ingest, compaction."
    )
    parser.add_argument("--master", help="Spark master for local runs, such as local[8]")
    commands = parser.add_subparsers(dest="command", required=True)

    report = commands.add_parser("report", help="the three period answers for a period")
    source = report.add_mutually_exclusive_group(required=True)
    source.add_argument("--data", help="folder holding the stored tables as <name>.parquet")
    source.add_argument("--ingest-root", help="folder of a streaming ingest's tables")
    report.add_argument("--start", required=True, help="dd/MM/yyyy HH:mm:ss, inclusive")
    report.add_argument("--end", required=True, help="dd/MM/yyyy HH:mm:ss, inclusive")
    report.add_argument("--summary", action="store_true", help="per-link summary instead of the answers")
    report.add_argument("--out", help="write Parquet here instead of printing")
    report.set_defaults(run=_report)

    ingest = commands.add_parser("ingest", help="stream a topic into the two tables until interrupted")
    ingest.add_argument("--topic", help="topic folder of Parquet message records")
    ingest.add_argument("--kafka", help="Kafka bootstrap servers, instead of a folder")
    ingest.add_argument("--topic-name", default="traffic.positions")
    ingest.add_argument("--root", required=True, help="folder for the tables and checkpoints")
    ingest.add_argument("--every", type=int, default=5, help="seconds between micro-batches")
    ingest.add_argument("--max-files", type=int, help="files per micro-batch (folder topics)")
    ingest.add_argument("--max-per-trigger", type=int, help="messages per micro-batch (Kafka)")
    ingest.add_argument("--state-partitions", type=int, help="state-store partitions at first start")
    ingest.set_defaults(run=_ingest)

    replay = commands.add_parser("replay", help="publish the trajectory log to a topic folder")
    replay.add_argument("--data", required=True, help="folder holding vehicle_log.parquet")
    replay.add_argument("--staging", required=True, help="staging folder; reused on restart")
    replay.add_argument("--topic", required=True, help="topic folder to publish to")
    replay.add_argument("--start", help="event time of t = 0 as dd/MM/yyyy HH:mm:ss (default: now)")
    replay.add_argument("--speedup", type=float, help="seconds of traffic per second of wall time")
    replay.add_argument("--ticks-per-chunk", type=int, default=1)
    replay.set_defaults(run=_replay)

    compact = commands.add_parser("compact", help="fold the statistics change table into a compaction")
    compact.add_argument("--root", required=True, help="the ingest's folder")
    compact.add_argument("--compacted", required=True, help="folder for compactions")
    compact.set_defaults(run=_compact)

    args = parser.parse_args(argv)
    spark = build_session(app=f"linkpulse-{args.command}", master=args.master)
    args.run(spark, args)


if __name__ == "__main__":
    main()
