"""Output tables with atomic commits.

Each write goes to a new directory, `commit=<number>-<label>`, and becomes visible only once that directory contains
a `_COMMITTED` marker file. Nothing is overwritten, so a job that fails mid-write leaves the table unchanged, and a job
can read the table it is about to replace. A table supports one writer at a time. A commit may include an `_index`, a
small table that summarizes its rows.
"""

import re
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from itertools import chain
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crossdock.session import briefly_set
from crossdock.sources.folders import Folder
from crossdock.sources.scratch import materialize_with_summary
from crossdock.sources.sizes import is_small

COMMITTED = "_COMMITTED"
CURRENT = "_CURRENT"
EXPIRED = "_EXPIRED"
INDEX = "_index"
_MAX_DIRS_PER_PARTITION = 8
_COMMIT_NAME_PATTERN = re.compile(r"commit=(\d+)-([\w.-]+)", re.ASCII)
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@dataclass(frozen=True)
class Commit:
    """A completed write. The `label` is an idempotency key that lets a retried step detect its earlier commit."""

    number: int
    label: str
    folder: Folder

    @cached_property
    def parts(self) -> dict[str, Folder]:
        """The commit's partition directories, keyed by partition value."""
        return {
            name.partition("=")[2]: self.folder / name
            for name in self.folder.names()
            if "=" in name
        }


class StoredTable(ABC):
    """A table stored as a directory of commits. Subclasses define which commits make up its current state.

    Args:
        split_by: the partition column; each commit gets one subdirectory per value.
        gather_by: the columns to repartition by before writing, to reduce the file count. Defaults to `split_by`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        split_by: str | None = None,
        file_format: str = "parquet",
        *,
        gather_by: Sequence[str] | None = None,
        compression: str | None = None,
    ) -> None:
        self.spark = spark
        self.root = Folder(spark, path)
        self.schema = schema
        self.split_by = split_by
        self.file_format = file_format
        self.gather_by = [split_by] if split_by and gather_by is None else gather_by
        self.write_options = {"compression": compression} if compression else {}
        self._known: dict[int, Commit] = {}
        self._written: list[Commit] = []

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table's current rows."""

    def commits(self) -> list[Commit]:
        """Return the completed commits, oldest first."""
        return list(self._finished(self._started()))

    def latest(self, label: str | None = None) -> Commit | None:
        """Return the latest completed commit, optionally filtered by `label`, without checking older commits."""
        return next(
            self._finished(
                c for c in reversed(self._started()) if label in (None, c.label)
            ),
            None,
        )

    def has(self, label: str) -> bool:
        return self.latest(label) is not None

    def read_index(self, commits: Sequence[Commit], schema: StructType) -> DataFrame:
        paths = [(commit.folder / INDEX / "rows").path for commit in commits]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else self._read([], schema)
        )

    def _started(self) -> list[Commit]:
        matches = sorted(
            filter(None, map(_COMMIT_NAME_PATTERN.fullmatch, self.root.names())),
            key=lambda match: int(match[1]),
        )
        return [
            Commit(int(match[1]), match[2], self.root / match[0]) for match in matches
        ]

    def _finished(self, commits: Iterable[Commit]) -> Iterator[Commit]:
        for commit in commits:
            if commit.number in self._known or commit.folder.has(COMMITTED):
                yield self._known.setdefault(commit.number, commit)

    def _commit(
        self,
        df: DataFrame,
        label: str,
        index: DataFrame | None = None,
        pre_commit_hook: Callable[[Commit], None] | None = None,
        expand: Callable[[DataFrame], DataFrame] | None = None,
        gather: bool = True,
    ) -> Commit:
        commit_number = 1 + max(
            (commit.number for commit in self._started()), default=0
        )
        dir_name = f"commit={commit_number:06d}-{label}"
        if not _COMMIT_NAME_PATTERN.fullmatch(dir_name):
            raise ValueError(
                f"a label may hold only letters, digits, dots, dashes and underscores: {label!r}"
            )
        commit = Commit(commit_number, label, self.root.create_child(dir_name))
        output_df = self._lay_out(df) if gather else df
        if expand:
            # Sort first; the writer would otherwise sort the expanded rows by the partition column.
            output_df = expand(
                output_df.sortWithinPartitions(self.split_by)
                if self.split_by
                else output_df
            )
        output_df = output_df.selectExpr(*self.schema.names)
        output_df.write.save(
            commit.folder.path,
            self.file_format,
            "append",
            self.split_by,
            **self.write_options,
        )
        if index is not None:
            index.write.parquet((commit.folder / INDEX / "rows").path)
        if pre_commit_hook:
            pre_commit_hook(commit)
        commit.folder.mark(COMMITTED)
        self._written.append(commit)
        return self._known.setdefault(commit_number, commit)

    def _lay_out(self, df: DataFrame) -> DataFrame:
        if not self.gather_by:
            return df
        # Rebalancing splits oversized partitions, but would coalesce a small input into a single task.
        if is_small(df):
            return df.repartition(
                self.spark.sparkContext.defaultParallelism, *self.gather_by
            )
        return df.hint("rebalance", *self.gather_by)

    def _read(
        self, folders: Sequence[Folder], schema: StructType | None = None
    ) -> DataFrame:
        schema = schema or self.schema
        if not folders:
            null_exprs = (
                f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
                for field in schema
            )
            return self.spark.range(0).selectExpr(*null_exprs).limit(0)
        reader = (
            self.spark.read.format(self.file_format)
            .schema(schema)
            .options(lineSep="\n", mode="FAILFAST")
        )
        if not self.split_by:
            return reader.load([folder.path for folder in folders])
        # By default Spark launches one listing task per directory, which costs more than the listing itself.
        with briefly_set(
            self.spark,
            _LISTING_PARALLELISM_KEY,
            self.spark.sparkContext.defaultParallelism,
        ):
            df = reader.option("basePath", self.root.path).load(
                [folder.path for folder in folders]
            )
        return df.selectExpr(*schema.names)


class AppendTable(StoredTable):
    """An append-only table."""

    def append(
        self,
        df: DataFrame,
        label: str = "rows",
        index: DataFrame | None = None,
        expand: Callable[[DataFrame], DataFrame] | None = None,
        gather: bool = True,
    ) -> Commit:
        """Append `df`, applying the optional `expand` transform after repartitioning. `expand` should not shuffle.

        With `gather=False`, repartitioning is skipped, so each task's rows should span only a few table partitions.
        """
        return self._commit(df, label, index, expand=expand, gather=gather)

    def read(
        self, commits: Sequence[Commit] | None = None, schema: StructType | None = None
    ) -> DataFrame:
        """Read the given commits (all by default), optionally with a different schema."""
        return self._read(
            [
                commit.folder
                for commit in (self.commits() if commits is None else commits)
            ],
            schema,
        )

    def read_days(self, dates: Collection[date]) -> DataFrame:
        """Read the given dates from a date-partitioned table without listing files in other partitions."""
        date_keys = set(map(str, dates))
        return self._read(
            [
                folder
                for commit in self.commits()
                for key, folder in commit.parts.items()
                if key in date_keys
            ]
        )


class SnapshotTable(StoredTable):
    """A table in which each commit is a full snapshot that replaces the previous one."""

    def replace(self, df: DataFrame, label: str = "rows") -> Commit:
        return self._commit(df, label)

    def read(self) -> DataFrame:
        latest_commit = self.latest()
        return self._read([latest_commit.folder] if latest_commit else [])

    def superseded(self) -> list[Folder]:
        """Return the directories of superseded snapshots, for cleanup."""
        return [commit.folder for commit in self.commits()[:-1]]

    def discard_superseded(self) -> None:
        """Delete the superseded snapshots written by this instance."""
        while len(self._written) > 1:
            self._written.pop(0).folder.remove()


class PartitionedTable(StoredTable):
    """A table partitioned by `split_by`, whose partitions can be overwritten or appended to independently.

    Partitions are dates or buckets, so their number does not grow with data volume. Each commit writes two text
    manifests of table-relative directories: `_CURRENT` lists the whole table and `_EXPIRED` lists what the commit
    superseded. Readers need only the latest commit, and cleanup can be done with external tools.
    """

    def update(
        self,
        df: DataFrame,
        label: str = "rows",
        *,
        replacing: Collection = (),
        index: DataFrame | None = None,
    ) -> Commit:
        """Truncate the partitions in `replacing` and append `df`. Partitions with many directories are compacted."""
        partition_dirs = self.folders()
        overwritten = set(map(str, replacing))
        fragmented = {
            key
            for key, folders in partition_dirs.items()
            if len(folders) >= _MAX_DIRS_PER_PARTITION
        } - overwritten
        if fragmented:
            df = df.select(self.schema.names).union(self.read(fragmented))

        def write_manifests(commit: Commit) -> None:
            expired_dirs = [
                folder
                for key in overwritten | fragmented
                for folder in partition_dirs.pop(key, [])
            ]
            current_dirs = [*chain(*partition_dirs.values()), *commit.parts.values()]
            for manifest_name, folders in (
                (CURRENT, current_dirs),
                (EXPIRED, expired_dirs),
            ):
                path_segments = sorted(
                    (folder.path.split("/")[-2:] for folder in folders),
                    key=itemgetter(1),
                )
                commit.folder.mark(manifest_name, map("/".join, path_segments))

        return self._commit(df, label, index, write_manifests)

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        label: str = "rows",
    ) -> Commit:
        """Overwrite the partitions present in `updates_df` with `merge_fn(existing_rows, updates_df)`."""
        updates_df, partitions = materialize_with_summary(
            updates_df, F.collect_set(self.split_by)
        )
        return self.update(
            merge_fn(self.read(partitions), updates_df), label, replacing=partitions
        )

    def folders(self) -> dict[str, list[Folder]]:
        """Return the current data directories, keyed by partition value."""
        latest_commit = self.latest()
        partition_dirs = defaultdict(list)
        for relative_path in (
            latest_commit.folder.lines_of(CURRENT) if latest_commit else ()
        ):
            partition_dirs[_parse_partition_value(relative_path)].append(
                self.root / relative_path
            )
        return dict(partition_dirs)

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the given partitions (all by default) without listing files in the others."""
        partition_dirs = self.folders()
        selected_keys = (
            partition_dirs
            if partitions is None
            else partition_dirs.keys() & set(map(str, partitions))
        )
        return self._read(
            [folder for key in sorted(selected_keys) for folder in partition_dirs[key]]
        )

    def changed_after(self, commit_number: int) -> set[str]:
        newer_commits = self._finished(
            commit for commit in self._started() if commit.number > commit_number
        )
        return {
            key
            for c in newer_commits
            for key in (
                *c.parts,
                *map(_parse_partition_value, c.folder.lines_of(EXPIRED)),
            )
        }

    def superseded(self) -> list[Folder]:
        """Return the superseded partition directories that still exist, for cleanup."""
        expired_paths = (
            path
            for commit in self.commits()
            for path in commit.folder.lines_of(EXPIRED)
        )
        return [self.root / path for path in expired_paths if self.root.has(path)]

    def discard_superseded(self) -> None:
        """Delete the superseded partition directories written by this instance."""
        current_paths = {folder.path for folder in chain(*self.folders().values())}
        for commit in self._written:
            for key in [
                key
                for key, folder in commit.parts.items()
                if folder.path not in current_paths
            ]:
                commit.parts.pop(key).remove()
        self._written = [commit for commit in self._written if commit.parts]


def _parse_partition_value(relative_path: str) -> str:
    return relative_path.rpartition("=")[2]
