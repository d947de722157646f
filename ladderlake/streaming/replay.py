"""Utilities to read input folders as streams and replay stored tables through a streaming job, e.g. for a backfill."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ladderlake.runtime import (
    MAX_BYTES_PER_TASK,
    run_in_parallel,
    new_work_folder,
    get_shuffle_partitions,
)


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: str | StructType
) -> DataFrame:
    """Read the Parquet files arriving in a folder as a stream with an explicit schema.

    A backlog is processed in micro-batches sized to the session's shuffle partition count. `maxFileAge` is raised
    because Spark otherwise skips files more than a week older than the newest one.
    """
    batch_bytes = get_shuffle_partitions(spark) * MAX_BYTES_PER_TASK
    return (
        spark.readStream.schema(schema)
        .options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d")
        .parquet(folder)
    )


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for a job's queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


def replay(
    tables: Sequence[DataFrame],
    start_job: Callable[..., Sequence[StreamingQuery]],
    n_chunks: int = 3,
) -> None:
    """Feed every row of `tables`, unchanged, to a streaming job in `n_chunks` chunks.

    `start_job` receives one stream per table. The job is restarted for each chunk and resumes from its checkpoint.
    Rows are assigned round-robin, so each chunk spans the whole time range and data arrives out of order.
    """
    spark = tables[0].sparkSession
    work_dir = new_work_folder(spark, "replay")
    staging_dirs, input_dirs = (
        [work_dir / f"{prefix}_{index}" for index in range(len(tables))]
        for prefix in ("waiting", "inbox")
    )

    def stage_chunks(index: int) -> None:
        chunk_id = pmod(monotonically_increasing_id(), lit(n_chunks))
        tables[index].withColumn("turn", chunk_id).write.parquet(
            staging_dirs[index].uri, partitionBy="turn"
        )
        input_dirs[index].create()

    try:
        run_in_parallel(spark, stage_chunks, range(len(tables)))
        streams = [
            read_parquet_stream(spark, (input_dir / "*").uri, table.schema)
            for input_dir, table in zip(input_dirs, tables)
        ]
        for chunk_id in range(n_chunks):
            for table, staging_dir, input_dir in zip(tables, staging_dirs, input_dirs):
                partition_dir = staging_dir / f"turn={chunk_id}"
                if not partition_dir.exists():
                    # Write a zero-row file so the job runs a batch and creates its table even without input.
                    table.limit(0).write.parquet(partition_dir.uri)
                partition_dir.move_to(input_dir / str(chunk_id))
            await_queries(start_job(*streams))
    finally:
        work_dir.remove()
