"""Spark session setup, shared scratch storage and concurrent job execution."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import TypeVar

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

# These settings do not affect results, so jobs can run on any session.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Numeric data is about a third smaller than with Spark's default codec, Snappy.
COMPRESSION = "zstd"

_scoped_scratch_tables: ContextVar[list[str]] = ContextVar("scratch tables")


def build_session(
    app_name: str = "tallyhouse", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master, catalog and sizing come from ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return builder.getOrCreate()


def get_local_mode_settings(cores: int) -> dict[str, str]:
    """Return settings for running Spark in local mode on the given number of cores."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    }


@contextmanager
def temporary_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a Spark SQL setting for the duration of a block."""
    previous = spark.conf.get(key)
    if previous == value:
        # Another thread may have set this value, in which case that thread will also restore it.
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path, since PySpark has no file system API."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory shared by all executors.

    On a cluster, ``spark.checkpoint.dir`` must point to the shared directory. Only local mode falls back
    to a temporary directory.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not scratch_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        scratch_dir = _get_local_scratch_dir()
    return f"{scratch_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@cache
def _get_local_scratch_dir() -> str:
    return f"file:{tempfile.mkdtemp(prefix='tallyhouse-')}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a shared scratch table and return a DataFrame that reads from it.

    This truncates the lineage and survives executor loss. Unlike an RDD checkpoint, the result supports
    column pruning and has accurate size statistics, so later joins broadcast it only if it is small.
    """
    spark = rows.sparkSession
    path = make_scratch_path(spark, "step")
    rows.write.parquet(path, mode="errorifexists", compression=COMPRESSION)
    if (scratch_paths := _scoped_scratch_tables.get(None)) is not None:
        scratch_paths.append(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_steps(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """:func:`materialize` the result of ``build`` and delete its intermediate scratch tables."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(materialize, build())


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch tables that :func:`materialize` created within the block.

    DataFrames built in the block must not be used after it. Scratch tables created outside any scope are
    not cleaned up, as with Spark's own checkpoints.
    """
    scratch_paths: list[str] = []
    token = _scoped_scratch_tables.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_tables.reset(token)
        for path in scratch_paths:
            fs, hadoop_path = resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]], max_workers: int = 8
) -> list[Result]:
    """Run independent Spark jobs concurrently, so that small tables do not wait for large ones.

    All jobs finish before the first failure is raised, so a restart cannot race with an in-flight write.
    """
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
