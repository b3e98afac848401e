"""Run a streaming job on a live topic from the command line.

    python -m sensorium.live statistics /jobs/statistics --kafka broker:9092 --topic plain --table /jobs/registry
    python -m sensorium.live monitor /jobs/monitor --files /landing/dn_messages --table /data/alarm_rules.parquet

    python -m sensorium.live alarms /jobs/alarms --kafka broker:9092 --topic dn --table /data/alarm_rules.parquet \\
        --rule-store /data/rule_entries.parquet --alarm-topic alarms

``--table`` is the folder of the registry (see ``registry_sync``) for the statistics and
the table of alarm rules for the monitor and the alarm feed.  The feed publishes each alarm once with its rule's
level; ``--evaluator package.module:Name`` puts a caller's evaluator in place of the
thresholds.  The job runs until it is stopped and resumes when started again on
the same folder; with ``--trigger available`` it ends when all messages are read.
"""

from __future__ import annotations

import argparse
import importlib
from functools import partial

from sensorium.operators.alarms import load_rules, publish_alarm_messages
from sensorium.operators.registry_store import read_store
from sensorium.session import build_session, ship_package
from sensorium.sources.messages import read_kafka, read_message_files
from sensorium.streaming import feed, jobs

JOBS = {"statistics": jobs.statistics_job, "light-statistics": jobs.light_statistics_job, "monitor": jobs.monitor_job}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="sensorium.live", description="Run a streaming job on a live topic.")
    parser.add_argument("job", choices=sorted([*JOBS, "alarms"]))
    parser.add_argument("folder", help="shared folder for the job's checkpoints and tables")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--files", help="folder in which stored records arrive as Parquet files")
    source.add_argument("--kafka", help="bootstrap servers; needs --topic and the Kafka connector")
    parser.add_argument("--topic")
    parser.add_argument("--table", help="folder of the registry, or Parquet table of the alarm rules")
    parser.add_argument("--rule-store", help="Parquet table of the rule store (entry_key, payload), for the alarm feed")
    parser.add_argument("--evaluator", help="package.module:Name of an evaluator for the alarm feed")
    parser.add_argument("--alarm-topic", help="Kafka topic to which the monitor or the alarm feed publishes")
    parser.add_argument("--alarm-servers", help="bootstrap servers of that topic, if others than --kafka")
    parser.add_argument("--max-records", type=int, default=500_000, help="records read from Kafka in one batch at most")
    parser.add_argument("--max-files", type=int, default=1_000, help="files read in one batch at most")
    parser.add_argument("--trigger", default="5 seconds")
    args = parser.parse_args(argv)
    servers = args.alarm_servers or args.kafka
    if args.kafka and not args.topic:
        parser.error("--kafka needs --topic")
    if args.alarm_topic and not servers:
        parser.error("--alarm-topic needs --alarm-servers")
    if not args.table and not (args.job == "alarms" and args.evaluator):
        parser.error(f"{args.job} needs --table")
    if args.job == "alarms" and not args.rule_store:
        parser.error("alarms needs --rule-store")
    spark = build_session()
    messages = (read_kafka(spark, args.kafka, args.topic, args.max_records) if args.kafka
                else read_message_files(spark, args.files, args.max_files))
    publish = partial(publish_alarm_messages, bootstrap_servers=servers, topic=args.alarm_topic) if args.alarm_topic else None
    if args.job == "alarms":
        entries = load_rules(spark.read.parquet(args.rule_store))
        if args.evaluator:
            module, _, name = args.evaluator.partition(":")
            ship_package(spark)
            find = feed.by_evaluator(entries, getattr(importlib.import_module(module), name))
        else:
            find = feed.by_thresholds(spark.read.parquet(args.table), entries)
        feed.alarm_feed(messages, find, args.folder, args.trigger, publish)
    else:
        more = {"publish": publish} if publish and args.job == "monitor" else {}
        table = spark.read.parquet(args.table) if args.job == "monitor" else read_store(spark, args.table)
        JOBS[args.job](messages, table, args.folder, args.trigger, **more)
    if args.trigger != "available":
        spark.streams.awaitAnyTermination()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
