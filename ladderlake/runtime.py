"""Utilities for Spark session setup, working directories on shared storage and concurrent jobs."""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ladderlake.sources.filesystem import SharedPath, WorkFolder

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_BYTES_PER_TASK = 128 * 1024**2
_MIN_BYTES_PER_TASK = 384 * 1024
_ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session tuned for this library. Any other session also works, as these settings do not affect results."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Recording the Python call site of every column expression makes plans several times slower to build.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Most jobs and all micro-batches share their cleaning code. These three settings let them compile it once.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.codegen.useIdInClassName": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        # Use RocksDB because streaming state may exceed executor memory.
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE_STORE,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    builder = SparkSession.builder.appName("ladderlake").config(
        map=defaults | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor of the cluster can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ladderlake-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, purpose: str) -> WorkFolder:
    """An unused path below `spark.checkpoint.dir`."""
    return WorkFolder(
        SharedPath.of(spark, _get_checkpoint_dir(spark)) / "ladderlake", purpose
    )


def _write_and_reopen(
    rows: DataFrame, folder: SharedPath, partition_by: Sequence[str] = ()
) -> DataFrame:
    rows.write.parquet(folder.uri, partitionBy=list(partition_by) or None)
    return folder.spark.read.schema(rows.schema).parquet(folder.uri)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet on shared storage and read them back. The files are deleted on application exit.

    This truncates the lineage, survives executor loss and gives the join planner accurate size statistics.
    """
    folder = new_work_folder(rows.sparkSession, "step")
    materialized_df = _write_and_reopen(rows, folder)
    folder.remove_on_exit()
    return materialized_df


@contextmanager
def staged(
    spark: SparkSession, rows: DataFrame, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files on context exit so that long-running jobs do not accumulate them."""
    folder = new_work_folder(spark, "stage")
    try:
        yield _write_and_reopen(rows, folder, partition_by)
    finally:
        folder.remove()


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame with known size statistics from a small collection of Python rows."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for `rows`. It is based on file sizes and is far too high after a join."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def can_broadcast(rows: DataFrame) -> bool:
    """Whether `rows` are known to be within `spark.sql.autoBroadcastJoinThreshold`."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def compute_parse_task_count(spark: SparkSession, n_bytes: int) -> int:
    """Return the task count for parsing `n_bytes` of text: one per core, subject to per-task size limits."""
    bytes_per_core = n_bytes / spark.sparkContext.defaultParallelism
    return max(
        1,
        round(
            n_bytes / min(max(bytes_per_core, _MIN_BYTES_PER_TASK), MAX_BYTES_PER_TASK)
        ),
    )


def run_in_parallel(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial shuffle partition count or its default parallelism, whichever is larger."""
    partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        int(partitions or spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
