"""Spark session utilities shared by all jobs: scratch space, checkpointing, parallelism and code distribution."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from importlib import resources
from importlib.resources.abc import Traversable
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from auditcast.sources import filesystem

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 8
FITS_PER_TASK = 2_000

_setup_lock = threading.RLock()
_contexts_with_package: weakref.WeakSet = weakref.WeakSet()
_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def session_builder(app_name: str = "auditcast") -> SparkSession.Builder:
    """Return a session builder with the recommended settings. Jobs also run on any other session."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def get_shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if not root:
            if not _is_local(spark):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            root = tempfile.mkdtemp(prefix="auditcast-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
    return root.rstrip("/")


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage so that it survives executor loss."""
    get_shared_root(frame.sparkSession)
    return frame.checkpoint()


def stage(frame: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet. Use for large DataFrames that are read repeatedly or partially."""
    spark = frame.sparkSession
    staging_dir = _scratch_folder.get() or filesystem.create_temporary_folder(
        spark, get_shared_root(spark), "stage"
    )
    path = f"{staging_dir}/{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Delete the tables this thread stages inside the block when it exits, rather than at application shutdown."""
    with filesystem.temporary_folder(
        spark, get_shared_root(spark), "scratch"
    ) as scratch_dir:
        token = _scratch_folder.set(scratch_dir)
        try:
            yield
        finally:
            _scratch_folder.reset(token)


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few rows. They are embedded in the query plan, so no Python worker is started."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema).coalesce(1)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return create_small_df(spark, [], schema)


def task_count(spark: SparkSession, per_core: int = 1) -> int:
    """Return a task count that uses all cores. Clusters may scale up, so they get at least the shuffle partitions."""
    n_tasks = per_core * spark.sparkContext.defaultParallelism
    return (
        n_tasks
        if _is_local(spark)
        else max(n_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan that has too few partitions for expensive per-row work. Large inputs are unchanged."""
    min_partitions = task_count(df.sparkSession)
    return (
        df.repartition(min_partitions)
        if df.rdd.getNumPartitions() < min_partitions
        else df
    )


def repartition_by_key(
    rows: DataFrame, *key: str, tasks_per_core: int = 4, n_keys: int | None = None
) -> DataFrame:
    """Repartition by ``key`` for compute-heavy work. AQE sizes partitions by bytes and would use too few tasks."""
    n_tasks = task_count(rows.sparkSession, tasks_per_core)
    return rows.repartition(min(n_tasks, n_keys or n_tasks), *key)


def repartition_for_fits(
    rows: DataFrame, *key: str, fits_per_task: int = FITS_PER_TASK
) -> DataFrame:
    """Like :func:`repartition_by_key`, for one slow model fit per row. Adds partitions to limit task duration."""
    return rows.repartition(
        max(task_count(rows.sparkSession, 4), rows.count() // fits_per_task), *key
    )


def run_concurrently(
    spark: SparkSession, work: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Submit the Spark jobs for independent ``items`` concurrently and return the results in input order."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        return [future.result() for future in futures]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, regardless of how the session was created."""
    sc = spark.sparkContext
    with _setup_lock:
        if sc in _contexts_with_package:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            _add_modules(archive, resources.files(__package__), __package__)
        path = f"{filesystem.create_temporary_folder(spark, get_shared_root(spark), 'code')}/{uuid.uuid4().hex}.zip"
        sc.addPyFile(filesystem.create_file(spark, path, buffer.getvalue()))
        _contexts_with_package.add(sc)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def _add_modules(
    archive: zipfile.ZipFile, package_dir: Traversable, prefix: str
) -> None:
    for entry in package_dir.iterdir():
        if entry.is_dir():
            _add_modules(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
