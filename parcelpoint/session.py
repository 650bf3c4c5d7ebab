"""Session settings, shared work folders and job time limits."""

from __future__ import annotations

import contextlib
import tempfile
import threading
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

# Settings the geocoder relies on: adaptive execution splits skewed join
# partitions (hot parcels, hot permits) and sizes shuffles at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # A union of equally hash-partitioned inputs can otherwise claim their
    # partitioning and be zipped against an 8-partition side (Spark 4.1).
    "spark.sql.unionOutputPartitioning": "false",
}

WORK_DIR_CONF = "spark.parcelpoint.workDir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with the recommended settings; for local runs and tests."""
    builder = SparkSession.builder.master(master).appName("parcelpoint")
    for key, value in {**RECOMMENDED_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions)}.items():
        builder = builder.config(key, value)
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """Shared folder for outputs, run logs and streaming checkpoints.

    ``spark.parcelpoint.workDir`` if set, else ``parcelpoint`` under
    ``spark.checkpoint.dir``: both name the same folder in every session, so
    logs and streams continue across runs. Only a local-mode session without
    either gets a fresh temporary folder. A session that has no checkpoint
    folder yet checkpoints under the work folder.
    """
    conf = spark.sparkContext.getConf()
    folder = spark.conf.get(WORK_DIR_CONF, None)
    if not folder:
        shared = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
        if shared:
            folder = shared.rstrip("/") + "/parcelpoint"
        elif spark.sparkContext.master.startswith("local"):
            folder = tempfile.mkdtemp(prefix="parcelpoint-")
            spark.conf.set(WORK_DIR_CONF, folder)
        else:
            raise RuntimeError(
                "set spark.checkpoint.dir (or spark.parcelpoint.workDir) to a folder shared by all executors"
            )
    folder = folder.rstrip("/")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder + "/checkpoints")
    return folder


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the work folder for one run of ``job``."""
    return f"{work_dir(spark)}/{job}/{uuid.uuid4().hex}"


@contextlib.contextmanager
def time_limit(spark: SparkSession, seconds: float | None) -> Iterator[None]:
    """Fail this block if it is not done after ``seconds``; None sets no limit.

    From then on its running Spark jobs are cancelled, and so are those it
    starts later. A block that ends too late without a cancelled job raises
    :class:`TimeoutError` itself.
    """
    if seconds is None:
        yield
        return
    sc = spark.sparkContext
    group = f"parcelpoint-{uuid.uuid4().hex}"
    done, late = threading.Event(), threading.Event()

    def watch() -> None:
        if not done.wait(seconds):
            late.set()
            while not done.is_set():
                sc.cancelJobGroup(group)
                done.wait(0.2)

    sc.setJobGroup(group, "time-limited block", interruptOnCancel=True)
    watcher = threading.Thread(target=watch, daemon=True)
    watcher.start()
    try:
        yield
    finally:
        done.set()
        watcher.join()
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc.setLocalProperty("spark.job.description", None)
    if late.is_set():
        raise TimeoutError(f"not done within {seconds} seconds")
