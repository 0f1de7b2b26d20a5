"""Command line: run one job over a folder of landed tables.

    python -m roomsense fuse --tables DIR [--out DIR] [--unit F|C]
    python -m roomsense backfill --tables DIR --out DIR [--day YYYY-MM-DD ...]
    python -m roomsense push-collect --tables DIR --out DIR
    python -m roomsense light-extract --tables DIR --out DIR
    python -m roomsense temperature-extract --tables DIR --out DIR
    python -m roomsense quarantine --tables DIR --out DIR
    python -m roomsense decode --tables DIR --out DIR
    python -m roomsense train --tables DIR [--model PATH]
    python -m roomsense stream-fusion --landing DIR --out DIR [--watermark "20 minutes"]
    python -m roomsense inspect --landing DIR --out DIR
    python -m roomsense periodic-ingest --landing DIR --out DIR [--period "60 seconds"] [--backfill]
    python -m roomsense stream-kafka --servers HOST:PORT --checkpoint DIR [--watermark ...]

Streaming runs until stopped; batch jobs print a row count of what they wrote.
"""

from __future__ import annotations

import argparse
import logging

from roomsense.session import build_session


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="roomsense", description="Room-sensor jobs on Spark.")
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("fuse", "backfill", "push-collect", "light-extract", "temperature-extract",
                 "quarantine", "decode", "train"):
        p = sub.add_parser(name)
        p.add_argument("--tables", required=True, help="folder of landed Parquet tables")
        p.add_argument("--out", default=None, required=name == "backfill", help="output folder (default: under spark.checkpoint.dir)")
        if name == "fuse":
            p.add_argument("--unit", default="F", choices=["F", "C"], help="unit of incoming temperatures")
        if name == "backfill":
            p.add_argument("--day", action="append", help="UTC day to (re)build; repeatable; default all")
        if name == "train":
            p.add_argument("--model", default=None, help="where to write the model (overwrites)")
    s = sub.add_parser("stream-fusion")
    s.add_argument("--landing", required=True, help="folder with one landing folder per feed table")
    s.add_argument("--out", required=True, help="messages, preview and checkpoints go here")
    s.add_argument("--watermark", default=None, help="event-time delay for bounded state, e.g. '20 minutes'")
    s.add_argument("--period", default="60 seconds", help="trigger period")
    k = sub.add_parser("stream-kafka")
    k.add_argument("--servers", required=True, help="Kafka bootstrap servers")
    k.add_argument("--checkpoint", required=True, help="checkpoint folder of the query")
    k.add_argument("--start", default="latest", choices=["earliest", "latest"])
    k.add_argument("--watermark", default=None, help="event-time delay for bounded state")
    g = sub.add_parser("periodic-ingest")
    g.add_argument("--landing", required=True, help="folder with the thermo_objects and light_polls landing folders")
    g.add_argument("--out", required=True, help="ingested rows and checkpoints go here")
    g.add_argument("--period", default="60 seconds", help="trigger period")
    g.add_argument("--backfill", action="store_true", help="process what is there and stop")
    i = sub.add_parser("inspect")
    i.add_argument("--landing", required=True, help="folder with the push and light landing folders")
    i.add_argument("--out", required=True, help="checkpoints go here")
    return parser


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run one job."""
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = build_session(f"roomsense-{args.job}")
    from roomsense.plans import jobs, occupancy

    if args.job == "stream-fusion":
        from roomsense.streaming.jobs import start_fusion
        from roomsense.streaming.landing import FUSION_TABLES, Landing
        landing = Landing(args.landing)
        schemas = {n: spark.read.parquet(landing.folder(n)).schema for n in FUSION_TABLES}
        start_fusion(spark, landing, args.out, schemas, args.watermark,
                     trigger={"processingTime": args.period})
        spark.streams.awaitAnyTermination()
        return
    if args.job == "stream-kafka":
        from roomsense.streaming.kafka import start_kafka_fusion
        start_kafka_fusion(spark, args.servers, args.checkpoint, args.start, args.watermark)
        spark.streams.awaitAnyTermination()
        return
    if args.job == "periodic-ingest":
        from roomsense.streaming.jobs import start_periodic_ingest
        from roomsense.streaming.landing import Landing
        landing = Landing(args.landing)
        schemas = {n: spark.read.parquet(landing.folder(n)).schema for n in ("thermo_objects", "light_polls")}
        queries = start_periodic_ingest(spark, landing, args.out, schemas, args.period, args.backfill)
        if args.backfill:
            for q in queries:
                q.awaitTermination()
        else:
            spark.streams.awaitAnyTermination()
        return
    if args.job == "inspect":
        from roomsense.streaming.jobs import start_inspection
        from roomsense.streaming.landing import Landing
        landing = Landing(args.landing)
        schemas = {n: spark.read.parquet(landing.folder(n)).schema
                   for n in ("feed_pushes", "luxmeter_messages")}
        queries = start_inspection(spark, landing, args.out, schemas, "console")
        for name, q in queries.items():
            logging.getLogger("roomsense").info("%s: %s", name, q.status)
        spark.streams.awaitAnyTermination()
        return
    if args.job == "fuse":
        out = jobs.fuse_sensors_job(spark, args.tables, args.out, args.unit)
    elif args.job == "backfill":
        table = f"{args.out.rstrip('/')}/{jobs.MERGED_TABLE}"
        jobs.backfill_days(spark, args.tables, table, args.day)
        out = jobs.read_day_partitioned(spark, table)
    elif args.job == "push-collect":
        out = jobs.push_collect_job(spark, args.tables, args.out)
    elif args.job == "light-extract":
        out = jobs.light_extract_job(spark, args.tables, args.out)
    elif args.job == "temperature-extract":
        out = jobs.temperature_extract_job(spark, args.tables, args.out)
    elif args.job == "quarantine":
        out = jobs.quarantine_job(spark, args.tables, args.out)
    elif args.job == "decode":
        out = jobs.decoded_readings_job(spark, args.tables, args.out)
    else:
        out = occupancy.train_occupancy_job(spark, args.tables, args.model)
        out.show(truncate=False)
    logging.getLogger("roomsense").info("%s: %d rows", args.job, out.count())


if __name__ == "__main__":
    main()
