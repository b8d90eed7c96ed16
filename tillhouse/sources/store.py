"""A versioned store of Parquet tables with atomic multi-table commits.

Spark commits one write at a time, but a load changes 17 tables. Each job therefore writes to its
own directory and then commits a small JSON manifest that lists the paths of every table::

    target/_versions/0000000007.json
    target/data/7-<random>/customer/part-....parquet

Readers use the latest manifest, so they never see uncommitted data and a failed job needs no
rollback. Committed files are never modified or deleted.
"""

import json
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import asdict, dataclass, field
from itertools import takewhile
from pathlib import PurePosixPath
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.settings import require_settings
from tillhouse.sources.filesystem import Folder
from tillhouse.sources.frames import create_small_dataframe

_VERSIONS_DIR = "_versions"
_DATA_DIR = "data"

# Prefixes of Spark's marker and checksum files.
_HIDDEN_PREFIXES = ("_", ".")


class ConcurrentChange(RuntimeError):
    """Raised when another job has committed to the store since this job's base version."""


class MissingTable(LookupError):
    """Raised when a required table has not been committed to the store."""


@dataclass(frozen=True)
class TableFiles:
    """A table's file or directory paths, and its schema as a DDL string."""

    schema: str
    paths: tuple[str, ...] = ()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the files into a DataFrame."""
        if not self.paths:
            return create_small_dataframe(spark, [], self.schema)
        return spark.read.schema(self.schema).parquet(*self.paths)

    def partitions(self, column: str, *values: object) -> "TableFiles":
        """Select partitions by value. The files must have been written with ``partition_by``."""
        partition_dirs = {f"{column}={value}" for value in values}
        return TableFiles(
            self.schema,
            tuple(p for p in self.paths if partition_dirs & _parse_partition_dirs(p)),
        )

    def with_partitions(self, updates: "TableFiles") -> "TableFiles":
        """Return these partitions plus ``updates``, replacing any with the same partition value."""
        paths_by_partition = {
            path.rpartition("/")[2]: path for path in self.paths + updates.paths
        }
        return TableFiles(updates.schema, tuple(paths_by_partition.values()))

    def split_by(self, keys_df: DataFrame) -> tuple["TableFiles", "TableFiles"]:
        """Split the files into those containing a key from ``keys_df`` and the rest."""
        if not self.paths:
            return self, self
        spark = keys_df.sparkSession
        file_keys_df = self.read(spark).select("_metadata.file_path", *keys_df.columns)
        matched_files_df = (
            file_keys_df.join(keys_df, keys_df.columns, "left_semi")
            .select("file_path")
            .distinct()
        )
        matched_paths = sorted(
            unquote(uri).replace(":///", ":/", 1)
            for (uri,) in matched_files_df.collect()
        )
        dirs_to_expand = {
            file.rpartition("/")[0]
            for file in set(matched_paths).difference(self.paths)
        }
        if not dirs_to_expand.issubset(self.paths):
            # An externally written directory with subdirectories needs a one-time full rewrite.
            return self, TableFiles(self.schema)
        expanded_paths = (
            f"{folder}/{name}"
            for folder in sorted(dirs_to_expand)
            for name in Folder(spark, folder).names("")
            if not name.startswith(_HIDDEN_PREFIXES)
        )
        all_files = TableFiles(self.schema, (*self.paths, *expanded_paths))
        excluded_files = TableFiles(self.schema, (*matched_paths, *dirs_to_expand))
        return TableFiles(self.schema, tuple(matched_paths)), all_files - excluded_files

    def __add__(self, other: "TableFiles") -> "TableFiles":
        return TableFiles(other.schema, self.paths + other.paths)

    def __sub__(self, other: "TableFiles") -> "TableFiles":
        excluded_paths = set(other.paths)
        return TableFiles(
            self.schema, tuple(p for p in self.paths if p not in excluded_paths)
        )


@dataclass(frozen=True)
class Snapshot:
    """The tables at one version, plus the metadata (``notes``) the writer saved for its next run."""

    spark: SparkSession
    tables: Mapping[str, TableFiles] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)
    version: int = 0

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str) -> DataFrame:
        """Read a table as of this snapshot."""
        if name not in self:
            raise MissingTable(f"no table {name} has been published there")
        return self.tables[name].read(self.spark)


class TableStore:
    """Versioned tables under a target directory. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, target: str):
        require_settings(target=target)
        self.spark = spark
        self.folder = Folder(spark, target)

    def _versions(self) -> list[int]:
        names = self.folder.names(_VERSIONS_DIR)
        return [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]

    def _snapshot(self, version: int) -> Snapshot:
        manifest = json.loads(self.folder.read_text(_version_file(version)))
        tables = {
            name: TableFiles(files["schema"], tuple(files["paths"]))
            for name, files in manifest["tables"].items()
        }
        return Snapshot(self.spark, tables, manifest["notes"], version)

    def current(self) -> Snapshot:
        """Return the latest committed snapshot, or an empty one if there are no commits."""
        versions = self._versions()
        return self._snapshot(versions[-1]) if versions else Snapshot(self.spark)

    def begin(self, base: Snapshot | None = None) -> "Draft":
        """Begin a transaction on the latest snapshot. If given, ``base`` must still be the latest."""
        return Draft(self.folder, base or self.current())

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a single table, commit, and read it back."""
        draft = self.begin()
        draft.replace(name, df)
        return draft.commit().read(name)

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List paths unreferenced by the last ``keep_versions`` versions, for retention cleanup.

        For a partially referenced directory, lists its unreferenced subdirectories and files. The
        result also includes the staging directory of any job that is still running.
        """
        if keep_versions < 1:
            raise ValueError("the newest version must be kept")
        retained_snapshots = map(self._snapshot, self._versions()[-keep_versions:])
        paths = {
            path
            for snapshot in retained_snapshots
            for files in snapshot.tables.values()
            for path in files.paths
        }
        referenced = {path.removeprefix(f"{self.folder.location}/") for path in paths}
        ancestor_dirs = {
            str(parent) for path in referenced for parent in PurePosixPath(path).parents
        }

        def find_unreferenced(folder: str) -> Iterator[str]:
            for name in self.folder.names(folder):
                entry = f"{folder}/{name}"
                if entry in referenced or name.startswith(_HIDDEN_PREFIXES):
                    continue
                yield from (
                    find_unreferenced(entry) if entry in ancestor_dirs else [entry]
                )

        return [
            f"{self.folder.location}/{entry}" for entry in find_unreferenced(_DATA_DIR)
        ]


class Draft:
    """An open transaction on a store. Readers see none of its changes until :meth:`commit`."""

    def __init__(self, folder: Folder, base: Snapshot):
        self.spark = base.spark
        self.tables = dict(base.tables)
        self.notes = dict(base.notes)
        self._version = base.version + 1
        self._store_folder = folder
        self._own_folder = folder.new_subfolder(f"{_DATA_DIR}/{self._version}-")

    def snapshot(self) -> Snapshot:
        """Return a snapshot that includes the uncommitted changes."""
        return Snapshot(self.spark, dict(self.tables), dict(self.notes), self._version)

    def new_folder(self, name: str) -> Folder:
        """Return a unique location under this draft's staging directory."""
        return Folder(
            self.spark, f"{self._own_folder.location}/{name}-{uuid4().hex[:8]}"
        )

    def write(self, name: str, df: DataFrame, *partition_by: str) -> TableFiles:
        """Write ``df`` to new files without adding them to a table.

        ``partition_by`` columns must hold simple, path-safe values. Each value gets its own
        directory and is not stored in the data files.
        """
        folder = self.new_folder(name)
        df.write.parquet(folder.location, partitionBy=list(partition_by) or None)
        schema = _to_ddl(
            column for column in df.dtypes if column[0] not in partition_by
        )
        if not partition_by:
            return TableFiles(schema, (folder.location,))
        pattern = "/".join(f"{column}=*" for column in partition_by)
        return TableFiles(schema, tuple(folder.matches(pattern)))

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite a table with ``df``."""
        self.tables[name] = self.write(name, df)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table, creating it if it does not exist."""
        self.attach(name, self.write(name, df))

    def attach(self, name: str, files: TableFiles) -> None:
        """Add existing files to a table, creating it if it does not exist."""
        self.tables[name] = self.tables[name] + files if name in self.tables else files

    def commit(self) -> Snapshot:
        """Commit all changes atomically."""
        tables = {name: asdict(files) for name, files in sorted(self.tables.items())}
        manifest_json = json.dumps({"tables": tables, "notes": self.notes}, indent=1)
        try:
            self._store_folder.create_text(_version_file(self._version), manifest_json)
        except FileExistsError as error:
            raise ConcurrentChange(f"version already published: {error}") from error
        return self.snapshot()

    def discard(self) -> None:
        """Delete the files written by this draft."""
        self._own_folder.remove()


def _parse_partition_dirs(path: str) -> set[str]:
    """Return the trailing ``column=value`` segments of a path."""
    return set(takewhile(lambda segment: "=" in segment, reversed(path.split("/"))))


def _version_file(version: int) -> str:
    return f"{_VERSIONS_DIR}/{version:010d}.json"


def _to_ddl(columns: Iterable[tuple[str, str]]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in columns)
