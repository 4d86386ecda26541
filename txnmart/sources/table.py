"""A versioned Parquet table that is updated with the write-audit-publish pattern.

Spark cannot overwrite Parquet that it is reading, and an overwrite that fails partway loses the table. Rows are
therefore always staged in a new directory under ``data/`` and validated against the table's constraints. They become
visible when the next numbered manifest under ``versions/``, which lists the active paths, is committed. Published
files are never modified or deleted, so a DataFrame remains a snapshot of the version it was read from.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field, replace
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from txnmart.files import FileSystem, write_parquet
from txnmart.functions.times import audit_time
from txnmart.operators.bounded import (
    sort_partitions_in_chunks,
    range_partition_and_sort,
)
from txnmart.operators.constraints import (
    ForeignKey,
    NotNull,
    Unique,
    enforce_constraints,
    enforce_keys,
)
from txnmart.operators.frames import (
    conform_schema,
    estimate_size_bytes,
    create_empty_df,
)
from txnmart.operators.positions import (
    FILE,
    pack_positions,
    split_by_position,
    with_file_position,
)
from txnmart.operators.ranges import covering_ranges
from txnmart.operators.skew import fits_broadcast, fits_hash_join
from txnmart.schemas import TableSpec
from txnmart.scratch import materialize, scratch_scope
from txnmart.session import run_in_parallel

# Maps each active directory or file of a table to the run that wrote all its rows, or None if it may hold several runs.
PartitionMap = dict[str, str | None]
Transform = Callable[[DataFrame], DataFrame]

# A merge prunes its scan by key range if the table is more than this many times as large as the incoming rows.
RANGE_SEARCH_RATIO = 2

_NO_RUN_ID = ""
_FILE_PATH_COLUMN = "_metadata.file_path"


class ConcurrentWriteError(RuntimeError):
    """Another writer changed the table while this write was in progress. Nothing was published."""


@dataclass(frozen=True)
class Version:
    number: int = 0
    parts: PartitionMap = field(default_factory=dict)
    # Idempotency token of the last write that supplied one.
    token: str | None = None


def build_not_null_constraint(spec: TableSpec) -> NotNull:
    return NotNull(f"{spec.name} not null ({', '.join(spec.required)})", spec.required)


def build_unique_constraints(spec: TableSpec) -> list[Unique]:
    return [
        Unique(f"{spec.name} unique ({', '.join(key)})", key) for key in spec.unique
    ]


def build_foreign_key_constraint(spec: TableSpec, parent_df: DataFrame) -> ForeignKey:
    return ForeignKey(
        f"{spec.name} references {spec.references.name}",
        *spec.references.key,
        parent_df,
    )


class Table:
    """The table stored at ``path``. It reads as empty until the first write and supports one writer at a time.

    Writes match columns by name and fill missing columns with their defaults. A write that violates a constraint raises
    ``ConstraintViolation`` and leaves the table unchanged. A write whose idempotency ``token`` matches the last one
    committed is skipped, so a stream can safely replay its last micro-batch. ``expected_rows`` is a hint that sets the
    number of tasks used for sorting and validation; an inaccurate value does not affect the result.

    ``parent`` is the table that this one references, and ``children`` are the tables that reference it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        parent: "Table | None" = None,
        children: Sequence["Table"] = (),
    ):
        self.spark = spark
        self.spec = spec
        self._parent = parent
        self._children = children
        self._files = FileSystem(spark, path)
        self.path = self._files.qualified(path)

    def exists(self) -> bool:
        return self._current().number > 0

    def paths(self) -> list[str]:
        """Return the Parquet directories and files of the current version, for use by any Parquet reader."""
        return list(self._current().parts)

    def read(self) -> DataFrame:
        return self._scan(self.paths())

    def read_run(self, run_id: str) -> DataFrame:
        """Return the rows with the given ``run_id``, skipping files known to belong to other runs."""
        candidates = (
            path
            for path, part_run_id in self._current().parts.items()
            if part_run_id in (run_id, None)
        )
        return self._scan(candidates).filter(col("run_id") == run_id)

    def adopt(self, paths: Iterable[str]) -> None:
        """Register existing Parquet data in place, without copying or validating it. The files are never modified."""
        base = self._current()
        self._publish(
            base,
            base.parts
            | {FileSystem(self.spark, path).qualified(path): None for path in paths},
        )

    def append(self, df: DataFrame, token: str | None = None) -> int:
        """Append ``df`` to a table without unique keys and return the number of rows written."""
        if self.spec.unique:
            raise ValueError(f"{self.spec.name} has a key: merge into it instead")
        base = self._current()
        if token and token == base.token:
            return 0
        new_parts, row_count = self._write_checked(df)
        self._publish(base, base.parts | new_parts, token)
        return row_count

    def update(
        self, transform: Transform, token: str | None = None, expected_rows: int = 0
    ) -> None:
        """Rewrite the whole table by applying ``transform`` to its current rows."""
        base = self._current()
        if token and token == base.token:
            return
        new_parts, _ = self._write_checked(
            transform(self._scan(base.parts)), expected_rows=expected_rows
        )
        self._protect_children(new_parts)
        self._publish(base, new_parts, token)

    def overwrite(self, df: DataFrame) -> None:
        """Replace all rows. For a keyed table ``df`` is counted first, so materialize it if it is costly to compute."""
        self.update(lambda _: df, expected_rows=df.count() if self.spec.unique else 0)

    def truncate(self) -> None:
        """Delete all rows, leaving one empty file so that readers can still infer the schema."""
        self._protect_children({})
        self._publish(
            replace(self._current(), token=None),
            {self._write(self._scan([])): _NO_RUN_ID},
        )

    def merge(
        self,
        df: DataFrame,
        run_id: str | None = None,
        keep_replaced: Callable[[DataFrame], object] = lambda df: None,
        expected_rows: int = 0,
    ) -> int:
        """Upsert ``df`` on the table's key and return the number of rows upserted.

        Only files that contain a replaced row are rewritten, and a small batch scans only the key ranges that cover it.
        Pass ``run_id`` if all rows share it. Any replaced rows are passed to ``keep_replaced`` before the commit.
        """
        if len(self.spec.unique) != 1:
            raise ValueError(
                f"{self.spec.name} does not have exactly one key: update it instead"
            )
        base = self._current()
        staged_dir = self._write(df, expected_rows=expected_rows)
        tasks = [
            lambda: self._audit(staged_dir, run_id, expected_rows),
            lambda: self._without_keys(base.parts, staged_dir, keep_replaced),
        ]
        row_count, retained_parts = run_in_parallel(self.spark, tasks)
        self._publish(
            base, retained_parts | ({staged_dir: run_id} if row_count else {})
        )
        return row_count

    def replace_run(self, run_id: str, df: DataFrame) -> int:
        """Replace a run's rows with ``df`` and return the number written. All rows of ``df`` must have ``run_id``."""
        base = self._current()
        tasks = [
            lambda: self._write_checked(df, run_id),
            lambda: self._without_run(base.parts, run_id),
        ]
        (new_parts, row_count), retained_parts = run_in_parallel(self.spark, tasks)
        if not row_count:
            self._protect_children(retained_parts)
        self._publish(base, retained_parts | new_parts)
        return row_count

    def delete_run(self, run_id: str, instead: DataFrame | None = None) -> int:
        """Atomically delete a run's rows and insert ``instead``, whose keys must be unused. Return the insert count."""
        base = self._current()
        new_parts, row_count = (
            ({}, 0) if instead is None else self._write_checked(instead)
        )
        parts = self._without_run(base.parts, run_id) | new_parts
        self._protect_children(parts)
        self._publish(base, parts)
        return row_count

    def compact(self) -> None:
        """Compact the small files left by many small loads, rewriting the table into evenly sized files."""
        sort_cols = self.spec.sorted_by
        self.update(
            lambda df: (
                df.repartitionByRange(*sort_cols, *df.columns)
                if sort_cols
                else df.hint("rebalance")
            )
        )

    def unused_files(self) -> DataFrame:
        """Return the ``path``, ``length`` and ``modificationTime`` of superseded or unpublished data files.

        A retention job may delete them once no reader uses an earlier version and no write is in progress.
        """
        data_dirs = (
            [f"{self.path}/data"] if self._files.exists(f"{self.path}/data") else []
        )
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        return (
            reader.load(data_dirs)
            .drop("content")
            .join(reader.load(self.paths()), "path", "left_anti")
        )

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        paths = list(paths)
        schema = self.spec.schema
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, schema)
        )

    def _write(
        self, df: DataFrame, clustered: bool = False, expected_rows: int = 0
    ) -> str:
        """Write to a new directory. ``clustered`` rows, read from this table's own files, need no shuffle."""
        unknown_cols = [name for name in df.columns if name not in self.spec.columns]
        if unknown_cols:
            raise ValueError(
                f"{self.spec.name} has no column {', '.join(unknown_cols)}"
            )
        df = conform_schema(df, self.spec.schema, self.spec.defaults_at(audit_time()))
        if sort_cols := self.spec.sorted_by:
            if self.spec.unique and not clustered:
                df = range_partition_and_sort(df, sort_cols, expected_rows)
            else:
                df = sort_partitions_in_chunks(df, sort_cols)
        staged_dir = f"{self.path}/data/{uuid4().hex}"
        write_parquet(df, staged_dir, compact=True)
        return staged_dir

    def _audit(self, staged_dir: str, run_id: str | None, expected_rows: int) -> int:
        """Validate and count the staged rows. If they share a ``run_id``, one lookup verifies the foreign key."""
        df = self._scan([staged_dir])
        if self._parent and (run_id is None or self._parent.read_run(run_id).isEmpty()):
            enforce_constraints(
                df, [build_foreign_key_constraint(self.spec, self._parent.read())]
            )
        return enforce_keys(
            df,
            build_not_null_constraint(self.spec),
            build_unique_constraints(self.spec),
            expected_rows,
        )

    def _protect_children(self, remaining_parts: PartitionMap) -> None:
        for child in self._children:
            if child.paths():
                enforce_constraints(
                    child.read(),
                    [
                        build_foreign_key_constraint(
                            child.spec, self._scan(remaining_parts)
                        )
                    ],
                )

    def _write_checked(
        self, df: DataFrame, run_id: str | None = None, expected_rows: int = 0
    ) -> tuple[PartitionMap, int]:
        staged_dir = self._write(df, expected_rows=expected_rows)
        row_count = self._audit(staged_dir, run_id, expected_rows)
        return ({staged_dir: run_id} if row_count else {}), row_count

    @scratch_scope()
    def _without_keys(
        self,
        parts: PartitionMap,
        staged_dir: str,
        keep_replaced: Callable[[DataFrame], object],
    ) -> PartitionMap:
        """Return ``parts`` rewritten to exclude the rows whose keys occur in ``staged_dir``."""
        if not parts:
            return parts
        key_cols = list(self.spec.key)
        source_df = self._scan([staged_dir])
        target_df = self._scan(parts)
        # Computing the ranges takes several passes over the new keys, so pruning only pays off for a much larger table.
        if estimate_size_bytes(target_df) > RANGE_SEARCH_RATIO * estimate_size_bytes(
            source_df
        ):
            target_df = target_df.filter(
                covering_ranges(source_df, self.spec.sorted_by or key_cols)
            )
        keys_df = source_df.select(*key_cols)
        if not fits_broadcast(keys_df) and fits_hash_join(keys_df):
            keys_df = keys_df.hint("shuffle_hash")
        # Shuffle only the keys. Full rows are then matched by file position, even if a reload replaces them all.
        positions_df = materialize(
            pack_positions(
                with_file_position(target_df).join(keys_df, key_cols, "left_semi")
            )
        )
        if not (touched_files := _collect_file_paths(positions_df.select(FILE))):
            return parts
        replaced_df, retained_df = split_by_position(
            self._scan(sorted(touched_files)), positions_df
        )
        tasks = [
            lambda: self._rewrite(parts, touched_files, retained_df),
            lambda: keep_replaced(replaced_df),
        ]
        return run_in_parallel(self.spark, tasks)[0]

    def _without_run(self, parts: PartitionMap, run_id: str) -> PartitionMap:
        """Return ``parts`` without the rows of ``run_id``. Only parts that may hold several runs are scanned."""
        other_parts = {
            path: part_run_id
            for path, part_run_id in parts.items()
            if part_run_id != run_id
        }
        multi_run_paths = [
            path for path, part_run_id in other_parts.items() if part_run_id is None
        ]
        if not multi_run_paths:
            return other_parts
        in_run = col("run_id").eqNullSafe(run_id)
        files = _collect_file_paths(
            self._scan(multi_run_paths).filter(in_run).select(_FILE_PATH_COLUMN)
        )
        return (
            self._rewrite(other_parts, files, self._scan(sorted(files)).filter(~in_run))
            if files
            else other_parts
        )

    def _rewrite(
        self, parts: PartitionMap, touched_files: set[str], retained_df: DataFrame
    ) -> PartitionMap:
        """Return ``parts`` with ``touched_files`` replaced by a new directory containing ``retained_df``."""
        affected_paths = {
            _find_partition_for_file(file, parts) for file in touched_files
        }
        result = {
            path: part_run_id
            for path, part_run_id in parts.items()
            if path not in affected_paths
        }
        for directory in affected_paths - touched_files:
            untouched_files = {
                _uri_to_hadoop_path(uri) for uri in self._scan([directory]).inputFiles()
            } - touched_files
            result |= dict.fromkeys(sorted(untouched_files), parts[directory])
        return result | {self._write(retained_df, clustered=True): None}

    def _version_file(self, number: int) -> str:
        return f"{self.path}/versions/{number:010d}.json"

    def _current(self) -> Version:
        """Find the latest version by exponential search. Versions have no gaps, so no directory listing is needed.

        A million versions take about forty existence checks.
        """

        def is_missing(number: int) -> bool:
            return not self._files.exists(self._version_file(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        if upper_bound == 1:
            return Version()
        latest = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        manifest = json.loads(self._files.read_text(self._version_file(latest)))
        parts = {
            (path if ":" in path else f"{self.path}/{path}"): run_id
            for path, run_id in manifest["parts"].items()
        }
        return Version(manifest["number"], parts, manifest["token"])

    def _publish(
        self, base: Version, parts: PartitionMap, token: str | None = None
    ) -> None:
        if base.number and parts == base.parts:
            return
        relative_parts = {
            path.removeprefix(f"{self.path}/"): run_id for path, run_id in parts.items()
        }
        version = Version(base.number + 1, relative_parts, token or base.token)
        try:
            self._files.create_text(
                self._version_file(version.number), json.dumps(vars(version))
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.spec.name} was changed by another writer"
            ) from error


def _collect_file_paths(uris_df: DataFrame) -> set[str]:
    """Collect the distinct file paths in a column. The result is no larger than the listing Spark needs for a scan."""
    return {_uri_to_hadoop_path(uri) for (uri,) in uris_df.distinct().collect()}


def _uri_to_hadoop_path(uri: str) -> str:
    """Convert a file URI from Spark to Hadoop's path format."""
    return unquote(uri).replace(":///", ":/", 1)


def _find_partition_for_file(file: str, parts: PartitionMap) -> str:
    path = file
    while path not in parts:
        path, separator, _ = path.rpartition("/")
        if not separator:
            raise LookupError(f"{file} lies under none of the table's paths")
    return path
