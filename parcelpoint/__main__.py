"""Command line: run a geocoding job over a folder of tables.

    spark-submit -m parcelpoint pass /data/tables /shared/runs/2024-02-01
    python -m parcelpoint pass /data/tables /shared/runs/2024-02-01 --run-ts "2024-02-01 07:15:00"

Commands: ``pass`` (one pass over all candidates), ``full`` (re-geocode
every eligible permit), ``run`` (a pass with its alert and run log, within
time limits), ``drain`` (capped passes), ``stream`` (geocode
permit files arriving in a folder, then stop), ``report`` (write the
outcome counts and the unresolved report of the current tables).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from parcelpoint.plans import geocode as geo
from parcelpoint.plans.reports import geocode_outcome_counts, unresolved_report
from parcelpoint.plans.schedule import Logs, scheduled_run
from parcelpoint.session import RECOMMENDED_CONF
from parcelpoint.sources.tables import load_tables


def _session() -> SparkSession:
    spark = SparkSession.builder.appName("parcelpoint").getOrCreate()
    given = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_CONF.items():
        if key.startswith("spark.sql.") and not given.contains(key):
            spark.conf.set(key, value)
    return spark


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="parcelpoint", description=__doc__.split("\n\n")[0])
    parser.add_argument("command", choices=["pass", "full", "run", "drain", "stream", "report"])
    parser.add_argument("tables", help="folder holding the input tables")
    parser.add_argument("out", help="folder of this run's outputs; the same one again resumes the run")
    parser.add_argument("--run-ts", default=None, help="run time (local, no zone); default now")
    parser.add_argument("--rejects", default=None, help="shared rejects table to append to")
    parser.add_argument("--logs", default=None, help="folder of the rejects, outbox and run logs (run); default in the run's folder")
    parser.add_argument("--time-limit", type=float, default=60.0, help="seconds for the lookups and for the write-back (run)")
    parser.add_argument("--permits-source", default=None, help="folder of arriving permit files (stream)")
    parser.add_argument("--batch-size", type=int, default=1000)
    parser.add_argument("--max-passes", type=int, default=11)
    args = parser.parse_args(argv)

    spark = _session()
    t = load_tables(spark, args.tables)
    if args.command == "pass":
        geo.geocode_pass(t, args.out, args.run_ts, rejects_path=args.rejects)
    elif args.command == "full":
        geo.full_regeocode(t, args.out, args.run_ts, rejects_path=args.rejects)
    elif args.command == "run":
        logs = Logs.under(args.logs or f"{args.out}/logs")
        scheduled_run(t, args.out, logs, args.run_ts, lookup_seconds=args.time_limit, write_seconds=args.time_limit)
    elif args.command == "drain":
        geo.batched_drain(t, args.out, args.batch_size, args.max_passes, args.run_ts, rejects_path=args.rejects)
    elif args.command == "stream":
        from parcelpoint.streaming import incremental_geocode

        incremental_geocode(t, args.permits_source or f"{args.tables}/permits.parquet", args.out, rejects_path=args.rejects)
    else:
        res = geo.resolution(t)
        geocode_outcome_counts(res).write.parquet(f"{args.out}/outcomes")
        unresolved_report(res).write.parquet(f"{args.out}/unresolved")


if __name__ == "__main__":
    main()
