"""Run one job over a folder of ticket tables, or one step over a lasting base folder.

    spark-submit --py-files ticketflow.zip ticketflow/__main__.py reports_from_files hdfs:///data/tickets --output hdfs:///out/reports
    python -m ticketflow --list
    python -m ticketflow stream hdfs:///tickets --messages hdfs:///log     # or --servers and --topic
    python -m ticketflow stream hdfs:///tickets --messages hdfs:///log --every "10 seconds"     # until told to stop
    python -m ticketflow stream hdfs:///live --messages hdfs:///log --totals     # into running totals
    python -m ticketflow totals hdfs:///live
    python -m ticketflow stop hdfs:///tickets
    python -m ticketflow refresh hdfs:///tickets
    python -m ticketflow report hdfs:///tickets --k 10 --year 2014
    python -m ticketflow consolidate hdfs:///tickets

Without --output the result is printed; with it, written as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession

from ticketflow.plans import jobs, operation
from ticketflow.plans.consolidate import consolidate_partials
from ticketflow.sources.messages import DEFAULT_TOPIC

STEPS = ("stream", "totals", "stop", "refresh", "report", "consolidate")


def available_jobs() -> dict[str, object]:
    """Every public job of `ticketflow.plans.jobs` taking (spark, folder)."""
    found = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "folder"]:
            found[name] = fn
    return found


def run_step(spark: SparkSession, args: argparse.Namespace, options: dict[str, int]) -> DataFrame | None:
    """Run a step over the base folder `args.folder`; only totals and a report have a result."""
    if args.job == "stream":
        source = dict(path=args.messages, bootstrap_servers=args.servers, topic=args.topic, totals=args.totals)
        if args.every:
            operation.stream_until_stopped(spark, args.folder, args.every, **source)
        else:
            operation.stream_new(spark, args.folder, **source)
    elif args.job == "totals":
        return operation.live_tables(spark, args.folder)
    elif args.job == "stop":
        operation.stop_stream(spark, args.folder)
    elif args.job == "refresh":
        operation.refresh(spark, args.folder)
    elif args.job == "consolidate":
        consolidate_partials(spark, args.folder)
    else:
        return operation.report(spark, args.folder, **options)
    return None


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ticketflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help=f"job name (see --list), or {', '.join(STEPS)}")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet inputs, or the base folder of a step")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--rows", type=int, default=50, help="rows to print without --output")
    parser.add_argument("--messages", help="message folder to stream")
    parser.add_argument("--every", help="keep streaming and look for new messages at this interval, such as '10 milliseconds'")
    parser.add_argument("--totals", action="store_true", help="stream into running totals, not into partial tables")
    parser.add_argument("--servers", help="Kafka servers to stream from")
    parser.add_argument("--topic", default=DEFAULT_TOPIC, help="Kafka topic")
    parser.add_argument("--k", type=int, help="rows of a top list, where the job has one")
    parser.add_argument("--year", type=int, help="year of the monthly counts, where the job has them")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    registry = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in {*registry, *STEPS} or not args.folder:
        parser.error(f"give a job from --list or a step, and a folder (got {args.job!r})")
    options = {name: getattr(args, name) for name in ("k", "year") if getattr(args, name) is not None}
    takes = inspect.signature(registry.get(args.job, operation.report)).parameters
    if unknown := set(options) - set(takes):
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")

    spark = SparkSession.builder.appName(f"ticketflow-{args.job}").getOrCreate()
    if args.job in STEPS:
        result = run_step(spark, args, options)
    else:
        result = registry[args.job](spark, args.folder, **options)
    if result is None:
        return
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
