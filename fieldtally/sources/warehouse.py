"""A file-based warehouse of Parquet tables with atomic multi-table commits."""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldtally.operators.merge import get_new_rows, replace_rows
from fieldtally.operators.reshape import union_by_name
from fieldtally.session import run_concurrently, create_empty_df, new_work_folder_path
from fieldtally.sources.folders import Folder
from fieldtally.sources.schemas import TABLES

_COMMITS_FOLDER = "commits"


class CommitConflict(RuntimeError):
    """Another job committed first. No changes were applied; refresh the warehouse and retry the job."""


@dataclass(frozen=True)
class Changes:
    """DataFrames that overwrite (`replace`) or `append` to tables, keyed by table name.

    If all rows belong to specific forms, set `forms` to overwrite only those and leave other forms' files untouched.
    """

    replace: Mapping[str, DataFrame] = field(default_factory=dict)
    append: Mapping[str, DataFrame] = field(default_factory=dict)
    forms: Collection[str] | None = None


@dataclass(frozen=True)
class _TableSegment:
    """A table's data `folder` (None for the seed), its `forms` if known, and the forms `replaced` by later writes."""

    folder: str | None
    forms: list[str] | None = None
    replaced: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class StagedWrite:
    """Table data that has been written to storage but is not visible to readers until committed."""

    table: str
    schema: dict
    part: _TableSegment
    replaces: bool


class Warehouse:
    """Tables stored under `root`, initialized from the read-only `<name>.parquet` tables in the `seed` folder.

    Spark writes every change to a new folder. A commit then creates a small manifest listing the folders of each
    table, so an interrupted job exposes no partial writes and no file is ever overwritten. Commits use optimistic
    concurrency: a commit fails if another was made since this instance last refreshed or committed.
    """

    def __init__(self, spark: SparkSession, root: str, seed: str | None = None):
        self.spark = spark
        self.root = Folder(spark, root)
        self._seed = Folder(spark, seed) if seed else None
        self._version = 0
        self._schemas: dict[str, dict] = {}
        self._parts: dict[str, list[_TableSegment]] = {}
        self._frames: dict[str, DataFrame] = {}
        self.refresh()

    @classmethod
    def scratch(cls, spark: SparkSession, seed: str | None = None) -> Warehouse:
        """Create a scratch warehouse in the cluster's shared folder."""
        return cls(spark, new_work_folder_path(spark), seed)

    def refresh(self) -> None:
        """Load the latest commit to pick up changes made by other jobs."""
        if not self.root.has(_commit_file_path(self._version + 1)):
            return
        self._version = int(
            self.root.names_in(_COMMITS_FOLDER)[-1].removesuffix(".json")
        )
        manifest = json.loads(self.root.read_text(_commit_file_path(self._version)))
        self._schemas = manifest["schemas"]
        self._parts = {
            name: [_TableSegment(**segment) for segment in segments]
            for name, segments in manifest["parts"].items()
        }
        self._frames = {}
        if self._seed is None and manifest["seed"]:
            self._seed = Folder(self.spark, manifest["seed"])

    def names(self) -> list[str]:
        """Return the sorted names of all declared or written tables."""
        return sorted({*TABLES, *self._parts})

    def has(self, name: str) -> bool:
        return bool(self._parts_of(name))

    def read(self, name: str) -> DataFrame:
        """Read a table as of the last commit. A declared table with no data yet returns an empty DataFrame."""
        if name not in self._frames:
            self._frames[name] = self.scan(name, lambda df: df)
        return self._frames[name]

    def scan(
        self, name: str, scan_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Read a table, applying `scan_filter` directly to each file scan, where `_metadata` is still available."""
        if segments := self._parts_of(name):
            return self._scan_parts(name, segments, scan_filter)
        if name not in TABLES:
            raise LookupError(f"the warehouse has no table {name!r}")
        return create_empty_df(self.spark, TABLES[name].columns)

    def read_written(self, staged: StagedWrite) -> DataFrame:
        """Read the rows of a staged write, whether or not it has been committed."""
        return self._read_folders(staged.table, staged.schema, [staged.part.folder])

    def schema(self, name: str) -> StructType:
        """Return the schema a table was written with. Unlike the schema from `read`, it preserves nullability."""
        return (
            StructType.fromJson(self._schemas[name])
            if name in self._schemas
            else self.read(name).schema
        )

    def unseen(self, name: str, df: DataFrame) -> DataFrame:
        """Return the rows of `df` whose keys are not yet in the declared table `name`."""
        return get_new_rows(self.read(name), df, TABLES[name].key)

    def additions(self, **table_dfs: DataFrame) -> Changes:
        """Build changes that append only rows with new keys to each named table."""
        return Changes(
            append={name: self.unseen(name, df) for name, df in table_dfs.items()}
        )

    def replacements(self, **table_dfs: DataFrame) -> Changes:
        """Build changes that upsert rows into each named table by key."""
        merged_dfs = {
            name: replace_rows(self.read(name), df, TABLES[name].key)
            for name, df in table_dfs.items()
        }
        return Changes(replace=merged_dfs)

    def write(
        self,
        name: str,
        df: DataFrame,
        replaces: bool,
        form_ids: Collection[str] | None = None,
    ) -> StagedWrite:
        """Stage `df` in a new table folder for a later commit."""
        table = TABLES.get(name)
        folder = f"_part=v{self._version + 1}-{uuid.uuid4().hex[:12]}"
        partition_by = table.partition_by if table else ()
        if table and not table.is_open:
            df = df.to(StructType.fromDDL(table.columns))
        if partition_by:
            # Unlike a repartition, a rebalance splits skewed partitions that are too large for one task.
            df = df.hint("rebalance", *partition_by)
        df.write.partitionBy(*partition_by).parquet(
            self.root / f"tables/{name}/{folder}"
        )
        return StagedWrite(
            name,
            df.schema.jsonValue(),
            _TableSegment(folder, None if form_ids is None else sorted(form_ids)),
            replaces,
        )

    def write_all(self, *changes: Changes) -> list[StagedWrite]:
        """Stage all tables in `changes` concurrently for a later commit."""
        write_tasks = [
            partial(self.write, name, df, table_dfs is change.replace, change.forms)
            for change in changes
            for table_dfs in (change.replace, change.append)
            for name, df in table_dfs.items()
        ]
        return list(run_concurrently(self.spark, dict(enumerate(write_tasks))).values())

    def commit(self, *changes: Changes | StagedWrite) -> None:
        """Stage any unwritten changes and commit atomically. Readers see all of the changes or none."""
        staged_writes = [
            change for change in changes if isinstance(change, StagedWrite)
        ]
        staged_writes += self.write_all(
            *(change for change in changes if isinstance(change, Changes))
        )
        segments_by_table = {
            staged.table: [*self._parts_beside(staged), staged.part]
            for staged in staged_writes
        }
        if len(segments_by_table) < len(staged_writes):
            raise ValueError("a commit can change a table only once")
        self._publish(
            {staged.table: staged.schema for staged in staged_writes}, segments_by_table
        )

    def merge_small_parts(self, name: str) -> None:
        """Compact a table's smallest segments into one. A segment is skipped while it is larger than all smaller
        ones combined, so each row is rewritten only about once each time the table doubles in size.
        """
        segments = [segment for segment in self._parts[name] if segment.folder]
        sizes = {
            segment.folder: self.root.size_of(f"tables/{name}/{segment.folder}")
            for segment in segments
        }
        segments.sort(key=lambda segment: sizes[segment.folder])
        prefix_sums = list(accumulate(sorted(sizes.values()), initial=0))
        to_compact = segments[
            : max(
                [
                    2,
                    *(
                        count
                        for count in range(2, len(prefix_sums))
                        if prefix_sums[count] <= 2 * prefix_sums[count - 1]
                    ),
                ]
            )
        ]
        compacted = self.write(
            name, self._scan_parts(name, to_compact, lambda df: df), replaces=False
        )
        self._publish(
            {},
            {
                name: [
                    *(
                        segment
                        for segment in self._parts[name]
                        if segment not in to_compact
                    ),
                    compacted.part,
                ]
            },
        )

    def part_counts(self) -> dict[str, int]:
        """Return the number of segments in each written table, excluding the seed."""
        return {
            name: sum(segment.folder is not None for segment in segments)
            for name, segments in self._parts.items()
        }

    def unused_folders(self) -> list[str]:
        """List folders orphaned by overwrites or interrupted jobs. Deleting them is left to a retention policy."""
        in_use = {
            (name, segment.folder)
            for name, segments in self._parts.items()
            for segment in segments
        }
        return [
            self.root / f"tables/{name}/{folder}"
            for name in self.root.names_in("tables")
            for folder in self.root.names_in(f"tables/{name}")
            if (name, folder) not in in_use
        ]

    def _parts_of(self, name: str) -> list[_TableSegment]:
        if name in self._parts:
            return self._parts[name]
        return (
            [_TableSegment(None)]
            if self._seed and self._seed.has(f"{name}.parquet")
            else []
        )

    def _parts_beside(self, staged: StagedWrite) -> list[_TableSegment]:
        """Return the existing segments that the table retains once `staged` is committed."""
        if not staged.replaces:
            return self._parts_of(staged.table)
        retained_segments = []
        for segment in (
            self._parts_of(staged.table) if staged.part.forms is not None else ()
        ):
            replaced_forms = {*segment.replaced, *staged.part.forms}
            if segment.forms is None or not replaced_forms.issuperset(segment.forms):
                retained_segments.append(
                    replace(
                        segment,
                        replaced=sorted(
                            replaced_forms.intersection(segment.forms or replaced_forms)
                        ),
                    )
                )
        return retained_segments

    def _publish(
        self,
        schemas: dict[str, dict],
        segments_by_table: dict[str, list[_TableSegment]],
    ) -> None:
        manifest = {
            "seed": self._seed.uri() if self._seed else None,
            "schemas": self._schemas | schemas,
            "parts": self._parts | segments_by_table,
        }
        try:
            self.root.create_text(
                _commit_file_path(self._version + 1),
                json.dumps(manifest, default=asdict),
            )
        except FileExistsError as exc:
            raise CommitConflict(
                f"another job has written to {self.root.path} in the meantime"
            ) from exc
        self._version += 1
        self._schemas, self._parts = manifest["schemas"], manifest["parts"]
        self._frames = {
            name: df
            for name, df in self._frames.items()
            if name not in segments_by_table
        }

    def _scan_parts(
        self,
        name: str,
        segments: list[_TableSegment],
        scan_filter: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        scan_groups = defaultdict(list)
        for segment in segments:
            scan_groups[segment.folder is None, *segment.replaced].append(
                segment.folder
            )
        scans = []
        for (is_seed, *replaced_forms), folders in scan_groups.items():
            df = (
                self._read_seed(name)
                if is_seed
                else self._read_folders(name, self._schemas[name], folders)
            )
            scans.append(
                scan_filter(
                    df.filter(~F.col("form_id").isin(replaced_forms))
                    if replaced_forms
                    else df
                )
            )
        return union_by_name(scans)

    def _read_seed(self, name: str) -> DataFrame:
        table = TABLES.get(name)
        reader = (
            self.spark.read
            if table is None or table.is_open
            else self.spark.read.schema(table.columns)
        )
        return reader.parquet(self._seed / f"{name}.parquet")

    def _read_folders(self, name: str, schema: dict, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(schema))
        base_path = self.root / f"tables/{name}"
        paths = [f"{base_path}/{folder}" for folder in folders]
        if name in TABLES and TABLES[name].partition_by:
            return reader.option("basePath", base_path).parquet(*paths).drop("_part")
        return reader.parquet(*paths)


def _commit_file_path(version: int) -> str:
    return f"{_COMMITS_FOLDER}/{version:010d}.json"
