"""Manage Parquet tables and their comments in the bronze, silver and gold namespaces of the session's catalog."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr

from ladderlake.operators.merging import net_changes, apply_net_changes
from ladderlake.runtime import run_in_parallel, create_small_df, staged
from ladderlake.sources.filesystem import SharedPath, WorkFolder
from ladderlake.sources.landing import LandingFolder

LAYERS = ("bronze", "silver", "gold")

# The shard column name encodes the shard count, as in `shard_of_64`, so the layout can be read from the schema.
_SHARD_PREFIX = "shard_of_"
_RUN_PROPERTY = "ladderlake.run"
# Markers that batch and streaming writes create alongside their committed files.
_COMMIT_MARKERS = ("_SUCCESS", "_spark_metadata")


class ForeignTableError(RuntimeError):
    """Raised when the catalog has a table with the requested name whose files belong to another lakehouse."""


@dataclass(frozen=True)
class Table:
    """The definition of a lakehouse table.

    Tables that are updated in place are rewritten at partition granularity. They are partitioned by the integer
    columns in `partition_by`, then by a hash of the `shard_by` column.
    """

    layer: str
    name: str
    comment: str
    partition_by: tuple[str, ...] = ()
    shard_by: str | None = None


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class _PartitionLayout:
    """The partitioning scheme of a table for a given shard count."""

    table: Table
    shards: int

    @property
    def columns(self) -> list[str]:
        return [
            *self.table.partition_by,
            *([f"{_SHARD_PREFIX}{self.shards}"] if self.table.shard_by else []),
        ]

    @property
    def label(self) -> Column:
        """The SQL partition spec of each row, e.g. `year=2019, shard_of_64=3`."""
        return expr(
            " || ', ' || ".join(f"'{name}=' || {name}" for name in self.columns)
        )

    def place(self, rows: DataFrame) -> DataFrame:
        if not self.table.shard_by:
            return rows
        return rows.withColumn(
            self.columns[-1],
            expr(f"INT(pmod(xxhash64({self.table.shard_by}), {self.shards}))"),
        )

    def partitions(self, rows: DataFrame, condition: str = "true") -> dict[str, bool]:
        """Map the spec of each partition in `rows` to whether any of its rows satisfies `condition`.

        The collected result has at most years * shards entries, regardless of the row count.
        """
        partitions = (
            self.place(rows)
            .groupBy(*self.columns)
            .agg(expr(f"bool_or({condition}) AS is_met"))
        )
        return dict(partitions.select(self.label, "is_met").collect())

    def gather(self, rows: DataFrame) -> DataFrame:
        """Assign shards and rebalance by partition, to avoid every task writing a file to every shard."""
        return (
            self.place(rows).hint("rebalance", *self.columns)
            if self.shards > 1
            else self.place(rows)
        )

    def writer(self, rebalanced_df: DataFrame) -> DataFrameWriter:
        return rebalanced_df.write.format("parquet").partitionBy(*self.columns)


def _drop_shard_columns(rows: DataFrame) -> DataFrame:
    return rows.drop(*(name for name in rows.columns if name.startswith(_SHARD_PREFIX)))


@dataclass(frozen=True)
class Lakehouse:
    """The medallion layers and landing folder of one deployment.

    `bronze`, `silver` and `gold` are namespaces in `catalog`, which defaults to the session's current catalog. Their
    files are stored under `root`, as is the landing folder unless `landing_dir` overrides it. `shards` applies when a
    sharded table is created or fully overwritten. Concurrent writes to the same table are not supported.
    """

    spark: SparkSession
    root: str
    bronze: str = "bronze"
    silver: str = "silver"
    gold: str = "gold"
    landing_dir: str | None = None
    shards: int = 1
    catalog: str | None = None

    @cached_property
    def folder(self) -> SharedPath:
        return SharedPath.of(self.spark, self.root)

    @cached_property
    def landing(self) -> LandingFolder:
        custom_path = self.landing_dir and SharedPath.of(self.spark, self.landing_dir)
        return LandingFolder(custom_path or self.folder / "landing")

    def location(self, table: Table) -> SharedPath:
        return self.folder / table.layer / table.name

    def namespace(self, layer: str) -> str:
        return (
            f"{self.catalog}.{getattr(self, layer)}"
            if self.catalog
            else getattr(self, layer)
        )

    def full_name(self, table: Table) -> str:
        return f"{self.namespace(table.layer)}.{table.name}"

    def set_up(self) -> None:
        """Create the namespaces and the landing folder if missing, then verify that all of them exist."""
        for layer in LAYERS:
            location = _quote_sql_string((self.folder / layer).uri)
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {self.namespace(layer)} LOCATION {location}"
            )
        self.landing.folder.create()
        if missing := self.missing():
            raise RuntimeError(
                f"The lakehouse is not set up; missing: {', '.join(missing)}"
            )

    def missing(self) -> list[str]:
        """Return the namespaces and folders that `set_up` still needs to create."""
        missing_names = [
            name
            for name in map(self.namespace, LAYERS)
            if not self.spark.catalog.databaseExists(name)
        ]
        return (
            missing_names
            if self.landing.folder.is_folder()
            else [*missing_names, self.landing.folder.uri]
        )

    def exists(self, table: Table) -> bool:
        """Return whether the table has been committed, re-registering it if a catalog without a metastore lost it."""
        name = self.full_name(table)
        if self._is_listed(table):
            return True
        location = self.location(table)
        if (
            not any((location / marker).exists() for marker in _COMMIT_MARKERS)
            or location.size() == 0
        ):
            return False
        self.spark.catalog.createTable(
            name, location.uri, "parquet", description=table.comment
        )
        if table.partition_by or table.shard_by:
            self.spark.catalog.recoverPartitions(name)
        return True

    def refresh(self, table: Table) -> None:
        """Refresh the table's metadata to pick up writes from other applications."""
        if self.exists(table):
            if table.partition_by or table.shard_by:
                self.spark.catalog.recoverPartitions(self.full_name(table))
            self.spark.catalog.refreshTable(self.full_name(table))

    def has_files(self, table: Table) -> bool:
        """Return whether the table exists and has data files. A partitioned table has files only if it has rows."""
        return (
            self.location(table).exists()
            and self.exists(table)
            and bool(self._stored(table).inputFiles())
        )

    def read(self, table: Table) -> DataFrame:
        """Read a table without its internal shard column."""
        return (
            _drop_shard_columns(self._stored(table))
            if table.shard_by
            else self._stored(table)
        )

    def write(self, table: Table, rows: DataFrame, run: str | None = None) -> DataFrame:
        """Overwrite a table's data and schema, and return the result. `rows` may be derived from the table itself.

        The previous version stays intact until all rows are computed. Only a complete table is registered.
        """
        layout = _PartitionLayout(table, self.shards if table.shard_by else 1)
        if self._is_listed(table) or self.location(table).exists():
            self._compute_then_overwrite(layout, rows)
        else:
            layout.writer(layout.gather(rows)).saveAsTable(
                self.full_name(table), path=self.location(table).uri
            )
        self.describe(table, run)
        return self.read(table)

    def clear(self, table: Table) -> None:
        """Truncate a table, preserving its schema."""
        self.write(table, self.read(table).limit(0))

    def write_all(
        self, tables: Mapping[Table, DataFrame], run: str | None = None
    ) -> list[DataFrame]:
        """Overwrite several tables concurrently using `write`."""
        return run_in_parallel(
            self.spark, lambda table: self.write(table, tables[table], run), tables
        )

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows to a table, creating it if it does not exist."""
        if self.exists(table):
            layout = self._layout(table)
            layout.writer(layout.gather(rows)).saveAsTable(
                self.full_name(table), mode="append"
            )
        else:
            self.write(table, rows)

    def describe(self, table: Table, run: str | None = None) -> None:
        """Store the table's comment and, if given, the run ID as table properties."""
        properties = {"comment": table.comment} | ({_RUN_PROPERTY: run} if run else {})
        assignments = ", ".join(
            f"{_quote_sql_string(key)} = {_quote_sql_string(value)}"
            for key, value in properties.items()
        )
        self.spark.sql(
            f"ALTER TABLE {self.full_name(table)} SET TBLPROPERTIES ({assignments})"
        )

    def written_by(self, table: Table) -> str | None:
        """Return the run ID of the table's last completed `write`, if any."""
        if not self.exists(table):
            return None
        return dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.full_name(table)}").collect()
        ).get(_RUN_PROPERTY)

    def merge(
        self,
        table: Table,
        changes: DataFrame,
        key: Sequence[str],
        order: Sequence[str] = (),
        keep: str = "true",
        bulk: bool = False,
    ) -> set[str]:
        """Merge `changes` into a partitioned table on `key` (see `net_changes`). All stored rows satisfy `keep`.

        Only partitions with actual changes are rewritten and returned, so repeating a merge writes nothing.
        Unless `bulk` is set, `changes` is read twice, so materialize it first if it is expensive to compute.
        """
        if not self.exists(table):
            self.write(table, changes.filter(keep))
            return set(self._layout(table).partitions(changes))
        with staged(
            self.spark, net_changes(self.read(table), changes, key, order, keep, bulk)
        ) as net_changes_df:
            return self.apply(table, net_changes_df, key)

    def apply(
        self,
        table: Table,
        changes: DataFrame,
        key: Sequence[str],
        log: DataFrame | None = None,
    ) -> set[str]:
        """Apply the materialized output of `net_changes` to a table and return the rewritten partitions.

        Unchanged rows in those partitions are copied without a shuffle. `changes` need not be materialized if it is
        compacted from a materialized `log` with the same changed keys and the same upserted keys.
        """
        layout = self._layout(table)
        affected_partitions = layout.partitions(
            changes if log is None else log, "sign = 1"
        )
        if affected_partitions:
            stored_df = self._stored(table).filter(
                layout.label.isin(*affected_partitions)
            )
            merged_df = apply_net_changes(stored_df, layout.gather(changes), key, log)
            delete_only = {
                spec
                for spec, has_upserts in affected_partitions.items()
                if not has_upserts
            }
            emptied = (
                delete_only.difference(layout.partitions(merged_df))
                if delete_only
                else ()
            )
            self._swap_partitions(layout, merged_df, emptied)
        return set(affected_partitions)

    def replace_where(self, table: Table, rows: DataFrame, predicate: Column) -> None:
        """Overwrite only the partitions matching `predicate`, a filter on the `partition_by` columns, with `rows`."""
        layout = self._layout(table)
        with staged(self.spark, rows.filter(predicate)) as replacement:
            old, new = run_in_parallel(
                self.spark,
                layout.partitions,
                [self.read(table).filter(predicate), replacement],
            )
            self._swap_partitions(
                layout, layout.gather(replacement), emptied=old.keys() - new.keys()
            )

    def _is_listed(self, table: Table) -> bool:
        name = self.full_name(table)
        expected_uri = self.location(table).uri
        if not self.spark.catalog.tableExists(name):
            return False
        details = {
            row.col_name: row.data_type
            for row in self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
        }
        catalog_uri = details.get("Location", "no folder")
        if all(
            SharedPath.of(self.spark, uri).uri != expected_uri
            for uri in (catalog_uri, unquote(catalog_uri))
        ):
            raise ForeignTableError(
                f"{name} lies in {catalog_uri}, not in {expected_uri}; give each lakehouse its own namespaces"
            )
        return True

    def _compute_then_overwrite(
        self, layout: _PartitionLayout, rows: DataFrame
    ) -> None:
        """Stage `rows`, then overwrite the table from the staged files, which are retained if the overwrite fails."""
        name = self.full_name(layout.table)
        location = self.location(layout.table)
        staging_dir = WorkFolder(
            self.folder / layout.table.layer, f"next_{layout.table.name}"
        )
        try:
            rows.write.parquet(staging_dir.uri)
        except BaseException:
            staging_dir.remove()
            raise
        writer = layout.writer(
            layout.gather(self.spark.read.schema(rows.schema).parquet(staging_dir.uri))
        )
        try:
            writer.saveAsTable(
                name,
                mode="overwrite",
                path=location.uri,
                partitionOverwriteMode="static",
            )
        except BaseException as error:
            error.add_note(f"All new rows of {name} are kept in {staging_dir.uri}")
            raise
        staging_dir.remove()

    def _stored(self, table: Table) -> DataFrame:
        if not self.exists(table):
            raise LookupError(
                f"The table {self.full_name(table)} has not been written yet"
            )
        return self.spark.table(self.full_name(table))

    def _layout(self, table: Table) -> _PartitionLayout:
        return _PartitionLayout(
            table,
            (
                int(self._stored(table).columns[-1].removeprefix(_SHARD_PREFIX))
                if table.shard_by
                else 1
            ),
        )

    def _swap_partitions(
        self, layout: _PartitionLayout, df: DataFrame, emptied: Collection[str] = ()
    ) -> None:
        """Replace partitions by dynamic overwrite, which stages new files so a failed job leaves the old ones intact."""
        name = self.full_name(layout.table)
        stored_df = self._stored(layout.table)
        writer = layout.writer(df.selectExpr(*stored_df.columns))
        writer.save(
            self.location(layout.table).uri,
            mode="overwrite",
            partitionOverwriteMode="dynamic",
        )
        self.spark.catalog.recoverPartitions(name)
        for spec in emptied:
            empty_df = create_small_df(
                self.spark, [], stored_df.drop(*layout.columns).schema
            )
            self.spark.sql(
                f"INSERT OVERWRITE {name} PARTITION ({spec}) SELECT * FROM {{nothing}}",
                nothing=empty_df,
            )
        self.spark.catalog.refreshTable(name)
