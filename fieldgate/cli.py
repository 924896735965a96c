"""Command-line entry point: check a dataflow spec, then run it.

    spark-submit --py-files fieldgate.zip fieldgate/cli.py --spec spec.json \\
        --storage-root hdfs://nn:8020 --kafka-bootstrap broker:9092

The spec is a file path or the JSON text itself.  Topic sinks go to Kafka
when --kafka-bootstrap is given, else to an append-only folder log named by
--topic-log.  With --check-only the spec is checked and nothing runs.  The
exit status is 0 on success, 2 when the spec has problems.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from fieldgate.functions.stamps import parse_run_ts
from fieldgate.plans.dataflow import RunSettings, run_spec
from fieldgate.plans.spec import spec_problems
from fieldgate.sinks.topics import FolderTopicLog, KafkaWriter


def parser() -> argparse.ArgumentParser:
    """Command-line options."""
    p = argparse.ArgumentParser(prog="fieldgate", description="Run a dataflow spec on Spark.")
    p.add_argument("--spec", required=True, help="spec file path or JSON text")
    p.add_argument("--storage-root", default="", help="URI prefix for every spec path")
    p.add_argument("--mount", action="append", default=[], metavar="PREFIX=URI", help="map a spec path prefix to a location")
    p.add_argument("--kafka-bootstrap", default=None, help="Kafka bootstrap servers for topic sinks")
    p.add_argument("--topic-log", default=None, help="folder that records topic messages instead of Kafka")
    p.add_argument("--run-ts", default=None, help="run timestamp (ISO-8601), default now")
    p.add_argument("--provenance", action="store_true", help="add _file_name and _line_no to records")
    p.add_argument("--check-only", action="store_true", help="only check the spec")
    return p


def load_spec_text(spec: str) -> str:
    if spec.lstrip().startswith("{"):
        return spec
    with open(spec, encoding="utf-8") as fh:
        return fh.read()


def run_from_args(spark: SparkSession | None, argv: list[str]) -> tuple[int, list]:
    """Parse arguments, check the spec and run it; return (exit status, deliveries)."""
    args = parser().parse_args(argv)
    text = load_spec_text(args.spec)
    problems = spec_problems(text)
    if problems:
        for p in problems:
            print(f"spec problem: {p}", file=sys.stderr)
        return 2, []
    if args.check_only:
        return 0, []
    if args.kafka_bootstrap:
        writer = KafkaWriter(args.kafka_bootstrap)
    elif args.topic_log:
        writer = FolderTopicLog(args.topic_log)
    else:
        writer = None
    spark = spark or SparkSession.builder.appName("fieldgate").getOrCreate()
    mounts = dict(m.split("=", 1) for m in args.mount)
    settings = RunSettings(
        storage_root=args.storage_root,
        mounts=mounts,
        topic_writer=writer,
        run_ts=parse_run_ts(args.run_ts),
        provenance=args.provenance,
    )
    return 0, run_spec(spark, text, settings)


def main(argv: list[str] | None = None) -> int:
    status, deliveries = run_from_args(None, list(sys.argv[1:] if argv is None else argv))
    for d in deliveries:
        print(json.dumps({"dataflow": d.dataflow, "sink": d.sink, "format": d.format, "to": d.destinations}))
    return status


if __name__ == "__main__":
    sys.exit(main())
