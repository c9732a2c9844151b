"""Spark runtime utilities: session setup, shared scratch storage, and distributing this package to executors."""

from __future__ import annotations

import io
import pickle
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import Broadcast, StorageLevel, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eyescreen.sources.filesystem import Location

Item = TypeVar("Item")
Result = TypeVar("Result")

# Below this many bytes per core, a Parquet scan may have fewer row groups than the cluster has cores.
_BYTES_PER_CORE = 128 * 2**20
_IS_SPREAD = "eyescreen.is_spread"
MAX_MODEL_BYTES = 2**30

_setup_lock = threading.RLock()
_contexts_with_package = weakref.WeakSet()


def build_session(
    name: str = "eyescreen", master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a session from the cluster config, by default with the Spark UI off and checkpoint cleanup on."""
    builder = SparkSession.builder.appName(name).config(
        map={
            "spark.ui.enabled": "false",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise ValueError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="eyescreen-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{shared_folder(spark)}/eyescreen/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder, so that it is computed once and survives executor loss."""
    shared_folder(rows.sparkSession)
    checkpointed = rows.checkpoint()
    # coalesce(1) tells the planner there is a single partition, so later aggregations and sorts need no shuffle.
    return (
        checkpointed.coalesce(1) if partition_count(checkpointed) == 1 else checkpointed
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame to executor disk within a ``with`` block. Partitions on a lost executor are recomputed."""
    try:
        yield rows.persist(StorageLevel.DISK_ONLY)
    finally:
        rows.unpersist(blocking=True)


def partition_count(rows: DataFrame) -> int:
    """Return the number of partitions in a scan or a materialized DataFrame."""
    return rows._jdf.queryExecution().toRdd().getNumPartitions()


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. For a scan, this is the total file size."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_if_small(
    rows: DataFrame, bytes_per_core: int = _BYTES_PER_CORE
) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row processing.

    A large scan already has enough input splits and is returned unchanged to avoid a large shuffle.
    """
    if rows.isStreaming or any(_IS_SPREAD in field.metadata for field in rows.schema):
        return rows
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores)
        if estimated_bytes(rows) < cores * bytes_per_core
        else rows
    )


def has_balanced_partitions(df: DataFrame) -> bool:
    """Count rows per partition and return whether none holds more than twice the average row count per core."""
    counts = df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    [(max_fraction,)] = counts.select(F.max("count") / F.sum("count")).collect()
    return (max_fraction or 0) * df.sparkSession.sparkContext.defaultParallelism <= 2


def mark_skip_repartition(rows: DataFrame, column: str) -> DataFrame:
    """Make :func:`repartition_if_small` skip a DataFrame whose ``column`` holds large values Spark cannot estimate."""
    return rows.withMetadata(column, {_IS_SPREAD: True})


def parallel_map(
    spark: SparkSession,
    work: Callable[[Item], Result],
    items: Iterable[Item],
    threads: int = 8,
) -> list[Result]:
    """Apply ``work`` to each item in a thread pool, so that independent Spark jobs do not wait on straggler tasks."""
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run ``steps`` concurrently with :func:`parallel_map` and return their results in order."""
    return parallel_map(spark, lambda step: step(), steps)


def local_frame(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so that reading it needs no Spark job or Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _setup_lock:
        # If the package is not a directory, it was imported from an archive already distributed with --py-files.
        if sc in _contexts_with_package or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        archive_path = Location(spark, scratch_path(spark, "package") + ".zip")
        archive_path.create(buffer.getvalue())
        sc.addPyFile(archive_path.uri)
        _contexts_with_package.add(sc)


class _PickleWrapper:
    """Makes any object, including closures, broadcastable via cloudpickle. Unpickles to the original object."""

    def __init__(self, value: object):
        self.content = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self.content,)


def broadcast_model(spark: SparkSession, model: Item) -> Broadcast[Item]:
    """Broadcast a model to the executors. Each Python worker reuses the model and its loaded state across tasks."""
    serialized = _PickleWrapper(model)
    if len(serialized.content) > MAX_MODEL_BYTES:
        raise ValueError(
            f"A model of {len(serialized.content):,} bytes is too large to broadcast. "
            "Give an ONNX adapter the path of its file on shared storage instead of its bytes."
        )
    ship_package(spark)
    return spark.sparkContext.broadcast(serialized)
