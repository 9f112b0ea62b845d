"""Spark session utilities for configuration, parallelism and shared storage."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tardywing.sources.files import make_temporary_folder

Item = TypeVar("Item")
Result = TypeVar("Result")

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SCRATCH_PROPERTY = "tardywing.scratch"


def get_session(
    app_name: str = "tardywing", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; the master comes from ``settings`` or spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of partitions needed to fully utilise the cluster."""
    cores = spark.sparkContext.defaultParallelism
    if is_local_mode(spark):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-process session falls back to a temporary folder when the setting is absent.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tardywing-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under ``tardywing/<purpose>`` in the shared folder."""
    return f"{get_shared_folder(spark)}/tardywing/{purpose}/{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared folder for intermediate data. It is deleted on application exit at the latest."""
    parent = (
        spark.sparkContext.getLocalProperty(_SCRATCH_PROPERTY)
        or f"{get_shared_folder(spark)}/tardywing/scratch"
    )
    return make_temporary_folder(spark, parent)


@contextmanager
def scratch_under(spark: SparkSession, folder: str) -> Iterator[None]:
    """Temporarily use ``folder`` as the scratch root for this thread and threads that inherit its properties."""
    previous_folder = spark.sparkContext.getLocalProperty(_SCRATCH_PROPERTY)
    spark.sparkContext.setLocalProperty(_SCRATCH_PROPERTY, folder)
    try:
        yield
    finally:
        spark.sparkContext.setLocalProperty(_SCRATCH_PROPERTY, previous_folder)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a small DataFrame to the shared folder so that it survives executor loss."""
    # Spark's built-in checkpoints cannot be redirected to a per-run folder.
    if rows.sparkSession.sparkContext.getLocalProperty(_SCRATCH_PROPERTY):
        return materialise(rows)
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialise(rows: DataFrame) -> DataFrame:
    """Materialise a large DataFrame as compressed Parquet, which is much smaller than a Spark checkpoint."""
    path = f"{create_scratch_folder(rows.sparkSession)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` inside a ``with`` block; cached blocks are recomputed after executor loss."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings inside a ``with`` block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Run independent Spark jobs concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
