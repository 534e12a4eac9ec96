"""A versioned Parquet table with atomic commits, on a file system or an object store."""

import json
import math
import re
import uuid
from bisect import bisect_left
from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deedlens.functions.sql import with_sql_columns, quote, summarize
from deedlens.operators.changes import apply_changes
from deedlens.operators.joins import PartitionHints, lookup_join, row_bytes
from deedlens.scratch import materialize
from deedlens.sources import files

# Approximate maximum number of rows per rewritten file.
FILE_ROWS = 16_000_000

# Approximate maximum in-memory size of a keyed table's file, since a single task sorts each one.
SORT_BYTES = 128 * 2**20

# Once more than this many files are under a quarter full, the next write compacts them.
MAX_SMALL_FILES = 16

# Number of versions to retain, so in-flight readers of superseded ones can finish. At least 2.
KEPT_VERSIONS = 16

# Maximum number of ranges used to summarize a batch's keys for file pruning.
MAX_KEY_SPANS = 100_000

_NAME = re.compile(r"v(\d+)-[0-9a-f]+")


class _DataFile(NamedTuple):
    path: str
    rows: int
    low: int
    high: int
    sort_bytes: int


class VersionedTable:
    """A table whose versions are manifests of data files, each committed by a marker in ``commits``.

    An interrupted write leaves the previous version readable. Writing the latest ``version`` again
    is a no-op, so micro-batch retries are idempotent; an older one is rejected, as it means that a
    stream has lost its checkpoint. Only one writer at a time is supported. A long-running writer
    deletes its own expired files, but never those written by an earlier run.

    A table with ``keys``, the first of which must be an integer, is updated with ``merge``. Each
    file holds a range of that key, and a merge rewrites only the files whose range it overlaps. A
    table without keys is updated with ``append``. Both kinds support ``replace``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        keys: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.root = root
        self.keys = list(keys)
        struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.schema = struct.toNullable()
        self._position = f"nvl(bigint({quote(keys[0])}), 0)" if keys else "0L"
        self._sort_bytes = row_bytes(self.schema) if keys else "0L"
        self._written: list[tuple[str, set[str]]] = []
        self._own_files: set[str] = set()

    @classmethod
    def find(cls, spark: SparkSession, root: str) -> "VersionedTable | None":
        """Open the table at ``root`` for reading with its stored schema, or return None if absent."""
        table = cls(spark, root, StructType())
        if not (commits := table._commits()):
            return None
        return cls(spark, root, table._read_listing(commits[max(commits)])["schema"])

    @property
    def version(self) -> int:
        """The latest committed version, or -1 if there is none."""
        return max(self._commits(), default=-1)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.version >= 0

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the last one before a version. Later writes don't affect it.

        ``matching``, a materialized DataFrame with one row per key, filters the result to those
        keys and prunes files that cannot contain them.
        """
        data_files = self._files(before)
        if matching is None or not (data_files := self._touched(data_files, matching)):
            return self._scan(data_files)
        lookup_keys = matching.select(*self.keys)
        hints = self._layout(data_files)
        return lookup_join(
            self._scan(data_files), lookup_keys, self.keys, "left_semi", layout=hints
        )

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``rows``."""
        if (version := self._claim(version)) is not None:
            rows = rows.select(*self.schema.names)
            self._commit(
                self._in_files(rows, [], rows) if self.keys else rows, [], version
            )

    def append(self, rows: DataFrame, version: int | None = None) -> None:
        """Append rows to a table without keys."""
        if self.keys:
            raise ValueError("a table with keys is changed by merge, not by append")
        if (version := self._claim(version)) is None:
            return
        data_files = self._files()
        rows = rows.select(*self.schema.names)
        if small_files := self._to_join(data_files):
            rows = self._in_files(self._scan(small_files), small_files).unionByName(
                rows
            )
        self._commit(rows, sorted({*data_files} - {*small_files}), version)

    def merge(self, changes: DataFrame, version: int | None = None) -> None:
        """Apply a change set of upserts and deletes (see ``operators.changes``)."""
        if not self.keys:
            raise ValueError("a table without keys is changed by append, not by merge")
        if (version := self._claim(version)) is None:
            return
        data_files = self._files()
        changes = materialize(changes)
        to_rewrite = sorted(
            {*self._touched(data_files, changes), *self._to_join(data_files)}
        )
        if to_rewrite:
            rows = apply_changes(
                self._scan(to_rewrite), changes, self.keys, self._layout(to_rewrite)
            )
        else:
            rows = changes.filter("NOT deleted").select(*self.schema.names)
        retained = sorted({*data_files} - {*to_rewrite})
        self._commit(self._in_files(rows, to_rewrite, changes), retained, version)

    def _scan(self, data_files: Sequence[_DataFile]) -> DataFrame:
        if not data_files:
            return self.spark.range(1).limit(0).select().to(self.schema)
        paths = [files.join(self.root, file.path) for file in data_files]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _layout(self, data_files: Sequence[_DataFile]) -> PartitionHints:
        """Derive the partition count and hot keys from file statistics.

        Files are range-partitioned, so a key that fills more than two has a single-key file.
        """
        num_partitions = math.ceil(
            sum(_estimate_file_count(file.rows, file.sort_bytes) for file in data_files)
        )
        hot_keys = ", ".join(
            sorted({str(file.low) for file in data_files if file.low == file.high})
        )
        return PartitionHints(
            num_partitions, f"{self._position} IN ({hot_keys})" if hot_keys else None
        )

    def _touched(
        self, data_files: list[_DataFile], keys_df: DataFrame
    ) -> list[_DataFile]:
        """Return the files whose key range may contain a key from ``keys_df``."""
        if not data_files:
            return []
        for shift in count(0, 9):
            bucketed = with_sql_columns(
                keys_df, _block=f"shiftright({self._position}, {shift})"
            )
            bounds = {"low": f"min({self._position})", "high": f"max({self._position})"}
            spans = sorted(
                summarize(bucketed, ["_block"], **bounds).take(MAX_KEY_SPANS + 1)
            )
            if len(spans) <= MAX_KEY_SPANS:
                break

        def overlaps_keys(file: _DataFile) -> bool:
            index = bisect_left(spans, file.low, key=lambda span: span.high)
            return index < len(spans) and spans[index].low <= file.high

        return list(filter(overlaps_keys, data_files))

    def _to_join(self, data_files: list[_DataFile]) -> list[_DataFile]:
        small_files = [
            file
            for file in data_files
            if 4 * _estimate_file_count(file.rows, file.sort_bytes) < 1
        ]
        return small_files if len(small_files) > MAX_SMALL_FILES else []

    def _in_files(
        self,
        rows: DataFrame,
        old_files: Sequence[_DataFile],
        new_rows: DataFrame | None = None,
    ) -> DataFrame:
        """Repartition ``rows`` to one partition per file, sized from ``old_files`` and ``new_rows``."""
        row_count = sum(file.rows for file in old_files)
        sort_bytes = sum(file.sort_bytes for file in old_files)
        if new_rows is not None:
            added_count, added_bytes = new_rows.selectExpr(
                "count(*)", f"sum({self._sort_bytes})"
            ).first()
            row_count = row_count + added_count
            sort_bytes = sort_bytes + (added_bytes or 0)
        num_partitions = max(1, math.ceil(_estimate_file_count(row_count, sort_bytes)))
        if not self.keys:
            return rows.repartition(num_partitions)
        # The source partition ID breaks ties, so that a hot key spreads over several files.
        partitioned = rows.repartitionByRange(
            num_partitions, F.expr(self._position), F.spark_partition_id()
        )
        return partitioned.sortWithinPartitions(*self.keys)

    def _claim(self, version: int | None) -> int | None:
        """Return the version to write, or None if it is a retry of the latest commit."""
        latest = self.version
        if version is None:
            return latest + 1
        if version < latest:
            raise ValueError(
                f"{self.root} is at version {latest}, past version {version}"
            )
        return version if version > latest else None

    def _commit(self, rows: DataFrame, retained: list[_DataFile], version: int) -> None:
        commit_name = f"v{version:09d}-{uuid.uuid4().hex[:12]}"
        version_dir = files.join(self.root, commit_name)
        rows.write.parquet(version_dir)
        written = self.spark.read.schema(self.schema).parquet(version_dir)
        row_metadata = written.selectExpr(
            f"concat('{commit_name}/', _metadata.file_name) AS path",
            f"{self._position} AS position",
            f"{self._sort_bytes} AS sort_bytes",
        )
        aggregates = {
            "rows": "count(*)",
            "low": "min(position)",
            "high": "max(position)",
        }
        file_stats = summarize(
            row_metadata, ["path"], **aggregates, sort_bytes="sum(sort_bytes)"
        )
        added = [_DataFile(*row) for row in file_stats.collect()]
        manifest = {
            "previous": self.version,
            "schema": self.schema.toDDL(),
            "files": retained + added,
        }
        files.write_text(self.spark, self._listing(commit_name), json.dumps(manifest))
        files.touch(self.spark, self._marker(commit_name))
        self._written.append((commit_name, {file.path for file in retained + added}))
        self._own_files |= {commit_name, *(file.path for file in added)}
        self._retire()

    def _retire(self) -> None:
        """Delete this writer's files that its last ``KEPT_VERSIONS`` versions don't reference."""
        if len(self._written) <= KEPT_VERSIONS:
            return
        expired_commit, _ = self._written.pop(0)
        referenced = set().union(*(paths for _, paths in self._written))
        unreferenced = (
            self._own_files
            - referenced
            - {path.partition("/")[0] for path in referenced}
        )
        self._own_files -= unreferenced
        data_uris = [files.join(self.root, path) for path in sorted(unreferenced)]
        for uri in (
            self._marker(expired_commit),
            self._listing(expired_commit),
            *data_uris,
        ):
            fs, path = files.resolve_hadoop_path(self.spark, uri)
            fs.delete(path, True)

    def _commits(self) -> dict[int, str]:
        names = files.list_names(self.spark, files.join(self.root, "commits"))
        return {
            int(match[1]): match[0] for match in map(_NAME.fullmatch, names) if match
        }

    def _files(self, before: int | None = None) -> list[_DataFile]:
        commits = self._commits()
        later_versions = [
            version for version in commits if before is not None and version >= before
        ]
        target_version = max(commits.keys() - later_versions, default=-1)
        if (
            later_versions
            and self._read_listing(commits[min(later_versions)])["previous"]
            != target_version
        ):
            raise LookupError(
                f"{self.root} no longer has its rows from before version {before}"
            )
        entries = (
            self._read_listing(commits[target_version])["files"]
            if target_version >= 0
            else []
        )
        return [self._file(*entry) for entry in entries]

    def _file(
        self, path: str, rows: int, low: int, high: int, sort_bytes: int | None = None
    ) -> _DataFile:
        """Parse a manifest entry. A missing size is estimated assuming fixed-width columns."""
        if sort_bytes is None:
            sort_bytes = rows * (16 + 8 * len(self.schema)) if self.keys else 0
        return _DataFile(path, rows, low, high, sort_bytes)

    def _read_listing(self, commit_name: str) -> dict:
        return json.loads(files.read_text(self.spark, self._listing(commit_name)))

    def _listing(self, commit_name: str) -> str:
        return files.join(self.root, "listings", f"{commit_name}.json")

    def _marker(self, commit_name: str) -> str:
        return files.join(self.root, "commits", commit_name)


def _estimate_file_count(rows: int, sort_bytes: int) -> float:
    return max(rows / FILE_ROWS, sort_bytes / SORT_BYTES)
