"""The landing folder: a byte-for-byte archive of every delivered file, from which all tables can be rebuilt.

    <folder>/<top_level_dir>/<subdir>/<file_id>_<name>    the files
    <folder>/manifest/                                    Parquet: id, original name, arrival time and path of each file

Each subdirectory holds a fixed range of ids, which bounds its file count. Subdirectories are distributed round-robin
across the top-level directories. Executors write, list and read the files. Reads are driven by the manifest, so no
single process ever holds the full listing.
"""

import logging
import re
from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from ladderlake.runtime import create_small_df, staged, compute_parse_task_count
from ladderlake.sources import landing_tasks
from ladderlake.sources.filesystem import SharedPath

log = logging.getLogger(__name__)

_MANIFEST_SCHEMA = "file_id bigint, file_name string, arrived_at timestamp_ntz, path string, n_bytes bigint"
_TOP_LEVEL_DIRS = 1024
_IDS_PER_SUBDIR = 4096
_MAX_STORED_NAME_LENGTH = 100


@dataclass(frozen=True)
class LandingFolder:
    folder: SharedPath

    @property
    def _manifest(self) -> SharedPath:
        return self.folder / "manifest"

    def manifest(self) -> DataFrame:
        """Return the manifest, with one row per landed file."""
        if not self._manifest.exists():
            return create_small_df(self.folder.spark, [], _MANIFEST_SCHEMA)
        return self.folder.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            self._manifest.uri
        )

    def _store(self, deliveries: DataFrame) -> None:
        self.folder.create()
        safe_name_expr = f"right(regexp_replace(file_name, '[^A-Za-z0-9.-]', '_'), {_MAX_STORED_NAME_LENGTH})"
        subdir_expr = f"file_id DIV {_IDS_PER_SUBDIR}"
        files_df = deliveries.selectExpr(
            "file_id",
            "file_name",
            "arrived_at",
            f"format_string('%d/%d/%d_%s', pmod({subdir_expr}, {_TOP_LEVEL_DIRS}), {subdir_expr}, file_id, {safe_name_expr}) AS path",
            "BIGINT(octet_length(content)) AS n_bytes",
            "content",
        )
        landed_df = files_df.mapInArrow(
            partial(landing_tasks.store_files, self.folder.uri), _MANIFEST_SCHEMA
        )
        landed_df.write.mode("append").parquet(self._manifest.uri)

    def land_new(self, deliveries: DataFrame) -> None:
        """Store the deliveries that are not yet in the manifest. Rerunning completes an interrupted call.

        New files are identified by id only, so content is not shuffled when there are few of them, and not read at
        all when there are none.
        """
        if not self._manifest.exists():
            self._store(deliveries)
            return
        unmatched_ids_df = deliveries.select("file_id").join(
            self.manifest(), "file_id", "left_anti"
        )
        with staged(self.folder.spark, unmatched_ids_df) as new_ids_df:
            if not new_ids_df.isEmpty():
                self._store(deliveries.join(new_ids_df, "file_id", "left_semi"))

    def _holds_other_files(self) -> bool:
        """Check for files not written by this class, ignoring the numbered directories an interrupted load leaves."""
        unmanaged_entries = (
            entry
            for entry in self.folder.entries()
            if not re.fullmatch(r"manifest|\d+|[._].*", entry.name)
        )
        return any(not entry.is_folder() or entry.size() for entry in unmanaged_entries)

    def land_once(self, deliveries: DataFrame) -> bool:
        """Run the initial load unless the folder already contains files. Return True if the load ran.

        Files left by an interrupted call are ignored, so that a rerun can complete it.
        """
        if self._holds_other_files() or not self.manifest().isEmpty():
            log.info("%s already holds files; nothing is loaded", self.folder.uri)
            return False
        self.land_new(deliveries)
        return True

    def listing(self) -> DataFrame:
        """List the files that storage reports in the root folder and in the manifest's subdirectories.

        Returns `file_id`, `file_name` and `n_bytes`. Files that are not in the manifest have a null `file_id`.
        """
        root_df = create_small_df(self.folder.spark, [("",)], "shelf string")
        dirs_df = (
            self.manifest()
            .selectExpr("substring_index(path, '/', 2) AS shelf")
            .union(root_df)
            .distinct()
        )
        partitioned_dirs_df = dirs_df.repartition(
            self.folder.spark.sparkContext.defaultParallelism, "shelf"
        )
        files_df = partitioned_dirs_df.mapInArrow(
            partial(landing_tasks.list_files, self.folder.uri),
            "path string, n_bytes bigint",
        )
        joined_df = files_df.join(self.manifest().drop("n_bytes"), "path", "left")
        return joined_df.select(
            "file_id", coalesce("file_name", "path").alias("file_name"), "n_bytes"
        )

    def read(self, file_names: Collection[str] | None = None) -> DataFrame:
        """Read the landed files with the delivery table's schema, optionally filtered to `file_names`."""
        files_df = (
            self.manifest()
            if file_names is None
            else self.manifest().filter(col("file_name").isin(*file_names))
        )
        n_tasks = compute_parse_task_count(
            self.folder.spark, files_df.agg(F.sum("n_bytes")).first()[0] or 0
        )
        load_files = partial(landing_tasks.load_files, self.folder.uri)
        loaded_df = files_df.repartition(n_tasks, "file_id").mapInArrow(
            load_files, f"{_MANIFEST_SCHEMA}, content binary"
        )
        return loaded_df.selectExpr(
            "file_id", "file_name", "arrived_at", "STRING(content) AS content"
        )
