"""The command line runs a pass and a report into new folders."""

from parcelpoint.__main__ import main
from parcelpoint.session import run_folder
from parcelpoint.sinks.attempts import read_once
from parcelpoint.sinks.logs import read_log
from parcelpoint.sources.tables import load_tables


def test_pass_and_report(spark, small):
    out = run_folder(spark, "cli")
    main(["pass", small, f"{out}/pass", "--run-ts", "2024-02-01 07:15:00", "--rejects", f"{out}/rejects"])
    snapshot = read_once(spark, f"{out}/pass/snapshot")
    assert snapshot.count() == load_tables(spark, small).permits.count()
    main(["report", small, f"{out}/report"])
    outcomes = {r.outcome: r.n for r in spark.read.parquet(f"{out}/report/outcomes").collect()}
    assert set(outcomes) == {"address", "parcel", "rounds_to_zero", "rejected", "no_match"}


def test_scheduled_run(spark, small):
    out = run_folder(spark, "cli")
    main(["run", small, f"{out}/run", "--logs", f"{out}/logs", "--time-limit", "600"])
    run = read_log(spark, f"{out}/logs/runs").first()
    assert run.remaining == run.candidates - run.resolved
