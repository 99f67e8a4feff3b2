"""Spark session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "brokerlane") -> SparkSession:
    """A session with AQE, UTC time and no web UI, suited to tests and local runs.

    On a cluster, pass the cluster's own settings instead; nothing in the library
    depends on this function.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by the session.

    A cluster names it in ``spark.checkpoint.dir``; that value is always used.
    Only a local-mode session without one gets a fresh folder of its own.
    """
    current = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="brokerlane-chk-")
    spark.conf.set(CHECKPOINT_KEY, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, unique path under the shared checkpoint folder for one run's outputs."""
    base = ensure_checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, "brokerlane", *parts, uuid.uuid4().hex)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table of its own in the shared work folder: computed once, and with a short plan from here on."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"


@contextmanager
def compiled_projections(spark: SparkSession) -> Iterator[None]:
    """Run wide projections as methods of at most 8000 bytes, which the JVM compiles; it interprets larger ones, several times slower.

    Holds for the actions inside the block; the session's own limit is restored after it.
    """
    before = spark.conf.get(METHOD_LIMIT_KEY)
    spark.conf.set(METHOD_LIMIT_KEY, "8000")
    try:
        yield
    finally:
        spark.conf.set(METHOD_LIMIT_KEY, before)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    The archive is built in a temporary folder of the driver, from which Spark
    serves it to the executors. Deployments that already pass the package with
    ``--py-files`` or install it on every node are unaffected.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    folder = os.path.realpath(tempfile.mkdtemp(prefix="brokerlane-py-"))
    archive = shutil.make_archive(os.path.join(folder, "brokerlane"), "zip", os.path.dirname(pkg_dir), "brokerlane")
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
