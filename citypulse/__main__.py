"""Run one job over a folder of tables: `python -m citypulse JOB TABLES_DIR [--out PATH]`.

Under spark-submit the job uses the submitted session's settings. Without `--out` the first
rows are shown; with it the result is written as Parquet (or `--format`), replacing `PATH`.
`python -m citypulse --list` names every job.

`python -m citypulse ingest ROOT --brokers HOST:PORT` takes all new messages of the five topics
into the warehouse under ROOT and reports what landed; call it again on the same ROOT as often as
wanted. `--messages PATH` reads stored messages instead, `--continuous` keeps running.
"""

from __future__ import annotations

import argparse
import sys


def jobs() -> dict:
    from citypulse.plans import marts, pipelines, refresh, streams

    found = {}
    for module in (marts, pipelines, refresh, streams):
        for name in dir(module):
            fn = getattr(module, name)
            if not name.startswith("_") and callable(fn) and getattr(fn, "is_job", False):
                found[name] = fn
    return found


def ingest(spark, args: argparse.Namespace) -> None:
    from citypulse.sources.topics import TopicSource
    from citypulse.streaming.ingest import FeedLayout, ingest_new, run_feeds

    source = TopicSource.kafka(args.brokers) if args.brokers else TopicSource(path=args.messages)
    layout, options = FeedLayout(args.tables_dir), {"max_per_trigger": args.max_per_trigger, "fmt": args.format}
    if args.continuous:
        run_feeds(spark, source, layout, until_drained=False, **options)
    else:
        ingest_new(spark, source, layout, **options).show()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="citypulse", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", help="of the result, or of the ingested tables")
    parser.add_argument("--brokers", help="ingest: Kafka bootstrap servers")
    parser.add_argument("--messages", help="ingest: folder of stored messages")
    parser.add_argument("--max-per-trigger", type=int, help="ingest: most messages (or files) of a micro-batch")
    parser.add_argument("--continuous", action="store_true", help="ingest: run until stopped")
    parser.add_argument("--master", default=None, help="only when not run under spark-submit")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job == "ingest":
        if not args.tables_dir or bool(args.brokers) == bool(args.messages):
            parser.error("ingest needs ROOT and either --brokers or --messages")
    elif args.job not in registry or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing TABLES_DIR; see --list")
    from pyspark.sql import SparkSession

    from citypulse.session import build_session

    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    if args.job == "ingest":
        ingest(spark, args)
        return 0
    result = registry[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
