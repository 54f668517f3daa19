"""Session settings and the shared working folder.

All jobs compute in UTC: calendar features, daily buckets and hourly windows
are defined on UTC wall-clock time, so the session zone is pinned before any
plan that depends on it is built.

Jobs that write tables or checkpoints put them under the folder the cluster
names in ``spark.checkpoint.dir``.  That folder is shared by all executors,
so lineage cuts and written tables survive the loss of an executor.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
import uuid
import zipfile
from collections.abc import Callable
from multiprocessing.pool import ThreadPool
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.util import inheritable_thread_target

T = TypeVar("T")

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC (runtime setting, safe to repeat)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> SparkSession:
    """Send this package to the Python workers, once for each application.

    Python functions of the jobs call package helpers, so every worker must be
    able to import the package, wherever the program was started.
    """
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        package = os.path.dirname(os.path.abspath(__file__))
        archive = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="run-")), "txnrisk_package.zip")
        with zipfile.ZipFile(archive, "w") as out:
            for folder, _, names in os.walk(package):
                for name in sorted(n for n in names if n.endswith(".py")):
                    path = os.path.join(folder, name)
                    out.write(path, os.path.relpath(path, os.path.dirname(package)))
        context.addPyFile(archive)
        _shipped.add(context.applicationId)
    return spark


def build_session(master: str = "local[*]", app: str = "txnrisk", **conf: str) -> SparkSession:
    """A session with the settings the jobs assume; extra ``conf`` wins."""
    builder = SparkSession.builder.master(master).appName(app)
    settings = dict(SESSION_DEFAULTS)
    settings["spark.ui.enabled"] = "false"
    settings["spark.ui.showConsoleProgress"] = "false"
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return use_utc(spark)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide working folder.

    It is read from ``spark.checkpoint.dir``, which a cluster must set: a
    machine-local folder would be lost with its executor.  Only a session on one
    machine falls back to a ``_txnrisk`` folder in its warehouse.
    ``DataFrame.checkpoint`` needs the folder registered on the SparkContext,
    which is done once.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        folder = warehouse.rstrip("/") + "/_txnrisk"
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder.rstrip("/") + "/checkpoints")
    return folder


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A sub-folder of the shared folder for one job's tables."""
    return "/".join([shared_dir(spark).rstrip("/"), "txnrisk", *parts])


def fresh_dir(base: str) -> str:
    """A new folder under ``base`` for one run's output.

    Every run writes into its own folder, so no job ever replaces or deletes
    data it did not create in the same run.
    """
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{base.rstrip('/')}/run={stamp}-{uuid.uuid4().hex[:8]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a result feeds several later stages (a baseline compared with
    many windows, a training frame read by four fits); recomputation after an
    executor loss then starts from the checkpoint, not from the raw scan.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def run_together(spark: SparkSession, tasks: list[Callable[[], T]], parallel: int = 4) -> list[T]:
    """The results of ``tasks``, in their order; up to ``parallel`` run at a time.

    A fit is a long row of short stages that leave cores idle; others fill the gaps.
    """
    with ThreadPool(min(parallel, len(tasks))) as pool:
        return pool.map(inheritable_thread_target(spark)(lambda task: task()), tasks, chunksize=1)


def spread_rows(df: DataFrame, key: str, rows_per_task: int = 250_000) -> DataFrame:
    """Materialise ``df``, dealt by ``key`` into equal parts for all cores, each in the order of ``key``.

    A fit reads its rows many times, so parts of uneven size would leave most
    cores idle on every pass.  The fixed order makes fits repeatable.
    """
    ready = cut_lineage(df)
    parts = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(ready.count() / rows_per_task))
    return cut_lineage(ready.repartition(parts, key).sortWithinPartitions(key))
