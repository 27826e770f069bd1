"""Versioned Parquet tables with atomic multi-table commits.

Each write goes to a new directory, and each version is a small JSON manifest listing every table's
directories. If a job fails before publishing its manifest, readers see none of its changes. Data files are
never overwritten or deleted. A warehouse supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Collection, Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwright.concurrency import run_concurrently
from chartwright.schemas import Catalog, Table
from chartwright.sources.folders import Location

Weeks = Collection[date | None]
# Spark's partition directory name for a null or empty value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# A warehouse and the callback to invoke after each commit to it.
CommitListener = tuple["Warehouse", Callable[["Draft"], None]]
_commit_listeners: dict[SparkSession, CommitListener | None] = {}


class Warehouse:
    """A set of versioned tables stored under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[int]:
        names = Location(self.spark, f"{self.root}/_versions").child_names()
        return [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]

    def version_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.root}/_versions/{version:010d}.json")

    def latest_version_sql(self) -> str:
        """Return a Spark SQL query for the latest ``version``. Manifests are listed each time a statement uses it."""
        if not self.versions():
            # Create an empty directory so the glob matches even before the first commit.
            Location(self.spark, f"{self.root}/_versions/none").make_folder()
        manifest_glob = (
            f"{Location(self.spark, self.root).as_pattern}/_versions/*".replace(
                "`", "``"
            )
        )
        version = "try_cast(regexp_extract(path, '([0-9]+).json$') AS INT)"
        return f"SELECT zeroifnull(max({version})) AS version FROM binaryFile.`{manifest_glob}`"

    def open(self, version: int | None = None) -> "Draft":
        """Open a writable snapshot of the given version, defaulting to the latest."""
        return Draft(
            self, max(self.versions(), default=0) if version is None else version
        )

    def read(self, table: Table, weeks: Weeks | None = None) -> DataFrame:
        return self.open().read(table, weeks)

    def catalog(self) -> Catalog:
        return self.open().catalog()

    def expired_folders(self, keep_versions: int = 1) -> list[str]:
        """List data directories used only by versions before the last ``keep_versions``, for retention cleanup."""
        folders_by_version = [
            self.open(version).data_folders() for version in self.versions()
        ]
        return sorted(
            set()
            .union(*folders_by_version[:-keep_versions])
            .difference(*folders_by_version[-keep_versions:])
        )


class Draft:
    """A warehouse snapshot plus staged changes that are invisible to other readers until :meth:`commit`.

    ``progress`` tracks each job's input offset and is committed atomically with the tables. ``summary`` holds
    the metrics reported by the job that committed this version.
    """

    def __init__(self, warehouse: Warehouse, version: int):
        self.spark = warehouse.spark
        self.version = version
        self._warehouse = warehouse
        manifest = (
            json.loads(warehouse.version_file(version).read_text()) if version else {}
        )
        self._folders: dict[str, list[str]] = manifest.get("folders", {})
        self._links: dict[str, str] = manifest.get("links", {})
        self.progress: dict[str, int] = manifest.get("progress", {})
        self.summary: dict[str, int] = manifest.get("summary", {})

    def __contains__(self, table: Table) -> bool:
        return table.name in self._folders

    def read(self, table: Table, weeks: Weeks | None = None) -> DataFrame:
        """Read a table, optionally filtered to the given week end dates. A table that was never written is empty."""
        folders, external_path = self._storage(table)
        if weeks is not None and table.by_week:
            folders = _filter_week_partitions(folders, weeks)
        if folders:
            rows = self._scan(table, folders).select(*table.columns)
        else:
            rows = self.spark.sql(
                f"SELECT inline(CAST(array() AS array<struct<{table.ddl}>>)) LIMIT 0"
            )
        if external_path:
            rows = rows.unionByName(
                self.spark.read.schema(table.ddl).parquet(external_path)
            )
        return rows if weeks is None else rows.filter(in_weeks(weeks))

    def catalog(self) -> Catalog:
        return Catalog.of(self.read)

    def stored_weeks(self, table: Table) -> list[date]:
        """Return the sorted, non-null ``end_date`` partition values of a table partitioned by week."""
        partition_values = {
            folder.rpartition("end_date=")[2]
            for folder in self._folders.get(table.name, [])
        }
        return sorted(
            date.fromisoformat(value) for value in partition_values - {NULL_PARTITION}
        )

    def data_folders(self) -> set[str]:
        root = self._warehouse.root
        return {
            f"{root}/{name}/{folder}"
            for name, folders in self._folders.items()
            for folder in folders
        }

    def changed_since(self, version: int, tables: Collection[Table]) -> bool:
        """Return whether a commit after ``version`` changed any of the tables, ignoring uncommitted changes."""
        previous = self._warehouse.open(version)
        current = self._warehouse.open(self.version)
        return any(
            previous._storage(table) != current._storage(table) for table in tables
        )

    def link(self, table: Table, path: str) -> None:
        """Reset the table to reference an external Parquet dataset, which is never copied or modified."""
        external_location = Location(self.spark, path)
        if not external_location.exists():
            raise FileNotFoundError(path)
        self.reset(table)
        self._links[table.name] = external_location.absolute

    def reset(self, table: Table) -> None:
        """Truncate the table, creating it if it does not exist."""
        self._folders[table.name] = []
        self._links.pop(table.name, None)

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows without rewriting existing files."""
        self._folders[table.name] = self._folders.get(table.name, []) + self._write(
            table, rows
        )

    def append_missing(self, table: Table, rows: DataFrame) -> None:
        """Deduplicate ``rows`` and append those not already in the table."""
        self.append(table, table.conform(rows).distinct().subtract(self.read(table)))

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        new_folders = self._write(table, rows)
        self.reset(table)
        self._folders[table.name] = new_folders

    def replace_weeks(self, table: Table, rows: DataFrame, weeks: Weeks) -> None:
        """Overwrite only the given week partitions with ``rows``. Linked or unpartitioned tables are fully rewritten."""
        if table.name in self._links or not table.by_week:
            self.replace(
                table,
                self.read(table)
                .filter(~in_weeks(weeks))
                .unionByName(table.conform(rows)),
            )
            return
        folders = self._folders.get(table.name, [])
        outdated = set(_filter_week_partitions(folders, weeks))
        self._folders[table.name] = [
            folder for folder in folders if folder not in outdated
        ] + self._write(table, rows)

    def delete(self, table: Table, keys: DataFrame) -> DataFrame:
        """Delete and return the rows matching ``keys``.

        Only the affected directories are rewritten, unless the table is linked or partitioned by week.
        """
        rows = self.read(table)
        deleted_df = rows.join(keys, keys.columns, "left_semi")
        if (
            table.name in self._links
            or table.by_week
            or not self._folders.get(table.name)
        ):
            self.replace(table, rows.join(keys, keys.columns, "left_anti"))
            return deleted_df
        scanned_df = self._scan(table, self._folders[table.name])
        affected_writes_df = (
            scanned_df.join(keys, keys.columns, "left_semi").select("write").distinct()
        )
        write_ids = [row.write for row in affected_writes_df.collect()]
        unaffected_folders = [
            folder
            for folder in self._folders[table.name]
            if folder.removeprefix("write=") not in write_ids
        ]
        remaining_df = scanned_df.filter(F.col("write").isin(write_ids)).join(
            keys, keys.columns, "left_anti"
        )
        self._folders[table.name] = unaffected_folders + self._write(
            table, remaining_df
        )
        return deleted_df

    def append_all(self, tables: Mapping[Table, DataFrame]) -> None:
        run_concurrently(
            self.spark,
            *(partial(self.append, table, rows) for table, rows in tables.items()),
        )

    def replace_all(self, tables: Mapping[Table, DataFrame]) -> None:
        run_concurrently(
            self.spark,
            *(partial(self.replace, table, rows) for table, rows in tables.items()),
        )

    def commit(self, **summary: int) -> int:
        """Commit all changes as the next version; raise ``FileExistsError`` on a concurrent commit conflict."""
        manifest = {
            "folders": self._folders,
            "links": self._links,
            "progress": self.progress,
            "summary": summary,
        }
        self._warehouse.version_file(self.version + 1).publish_text(
            json.dumps(manifest, indent=1, sort_keys=True)
        )
        self.version += 1
        self.summary = summary
        self._tell_followers()
        return self.version

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        base_path = f"{self._warehouse.root}/{table.name}"
        reader = self.spark.read.schema(table.ddl).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{folder}" for folder in folders))

    def _tell_followers(self) -> None:
        for listener_warehouse, on_commit in filter(
            None, list(_commit_listeners.values())
        ):
            same_root = (
                len(
                    {
                        Location(self.spark, wh.root).absolute
                        for wh in (listener_warehouse, self._warehouse)
                    }
                )
                == 1
            )
            if (
                same_root
                and listener_warehouse.spark.sparkContext is self.spark.sparkContext
            ):
                on_commit(listener_warehouse.open(self.version))

    def _storage(self, table: Table) -> tuple[list[str], str | None]:
        return self._folders.get(table.name, []), self._links.get(table.name)

    def _write(self, table: Table, rows: DataFrame) -> list[str]:
        folder = f"write=v{self.version + 1}-{uuid.uuid4().hex[:12]}"
        path = f"{self._warehouse.root}/{table.name}/{folder}"
        if not table.by_week:
            table.conform(rows).write.parquet(path)
            return [folder]
        # Rebalance to coalesce a small partition into one file while splitting a large one across tasks.
        table.conform(rows).hint("rebalance", "end_date").write.partitionBy(
            "end_date"
        ).parquet(path)
        return [
            f"{folder}/{name}"
            for name in Location(self.spark, path).child_names()
            if name.startswith("end_date=")
        ]


def set_commit_listener(spark: SparkSession, listener: CommitListener | None) -> None:
    """Register a listener for this application's commits to one warehouse, replacing the session's previous listener."""
    _commit_listeners[spark] = listener


def weeks_of(rows: DataFrame) -> list[date | None]:
    """Collect the distinct end dates of ``rows``. The result size is bounded by the date range, not the row count."""
    return [row.end_date for row in rows.select("end_date").distinct().collect()]


def in_weeks(weeks: Weeks) -> Column:
    """Build a null-safe predicate that checks whether ``end_date`` is in ``weeks``."""
    # Use SQL literals because Python dates are converted through a Java class that shifts some dates in 1582.
    date_literals = ", ".join(f"DATE '{week}'" for week in weeks if week is not None)
    predicate = (
        F.expr(f"end_date IS NOT NULL AND end_date IN ({date_literals})")
        if date_literals
        else F.lit(False)
    )
    return predicate | F.isnull("end_date") if None in weeks else predicate


def _filter_week_partitions(folders: list[str], weeks: Weeks) -> list[str]:
    partition_names = {f"end_date={week or NULL_PARTITION}" for week in weeks}
    return [
        folder for folder in folders if folder.rpartition("/")[2] in partition_names
    ]
