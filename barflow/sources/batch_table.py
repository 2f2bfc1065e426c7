"""Idempotent appends and upserts on plain Parquet.

Each batch is written to its own numbered folder, which becomes visible once it is marked as complete.
The cost of an upsert therefore depends on the batch size, not the table size; an interruption never leaves a partial
write visible; and a retried batch reads the previous snapshot and is not written twice. For each key, readers see
the row from the latest batch.

    _table.json                    schema and key columns
    base-<attempt>/                the initial load, if any
    batch-7-7-0-<attempt>/         batch 7
    batch-0-15-1-<attempt>/        batches 0 to 15, compacted so that readers open fewer folders
    batch-0-31-0-whole-<attempt>/  the initial load merged with the upserts of batches 0 to 31: the new base

Small lookups are cheap too. Files are sorted by key and use small pages, so key filters can skip pages, and a
table of bars can be partitioned by month into `month=<number>/` subfolders.
"""

import itertools
import time
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barflow.errors import StorageError
from barflow.functions.times import month_number
from barflow.operators.latest import last_n_per_key
from barflow.schemas import BAR_KEY
from barflow.sources.files import Location, ManagedFolder

FOLD_AFTER = 16
# Upserts are compacted into the base once they reach this fraction of its size, which bounds write amplification.
COMPACTION_THRESHOLD = 0.25
# How long a folder replaced by compaction is retained for readers that are still scanning it.
KEEP_FOLDED_SECONDS = 3_600

KeyFilter = Callable[[DataFrame], DataFrame]

_BATCH = "_batch"
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 1_000}


class _Folder(NamedTuple):
    first: int
    last: int
    times_folded: int
    name: str

    @classmethod
    def at(cls, path: str) -> "_Folder":
        name = path.rsplit("/", 1)[1]
        return cls(*map(int, name.split("-")[1:4]), name)

    @property
    def is_whole(self) -> bool:
        return "-whole-" in self.name


class BatchTable:
    """A single-writer table stored as numbered batches. Writes are upserts if `keys` is set, otherwise appends.

    A `monthly` table is partitioned by the month of `bar_ts` and sorted by series.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str] = (),
        monthly: bool = False,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.monthly = monthly
        self._stored_schema = StructType.fromDDL(f"{schema}, {_BATCH} string")
        self.columns = self._stored_schema.names[:-1]
        self._location = Location(spark, path)
        self._written: dict[_Folder, ManagedFolder] = {}
        self._folded_at: dict[_Folder, float] = {}

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        return Location(spark, path).has_match("_table.json")

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "BatchTable":
        """Open an existing table using the schema and keys from its metadata file."""
        metadata_file = Location(spark, f"{path}/_table.json")
        metadata_file.require("table")
        return cls(spark, path, **metadata_file.read_json())

    def claim(self, writer_id: str) -> None:
        """Bind the table to the stream that assigns its batch IDs. Another stream's batches would look like retries."""
        writer_file = Location(self.spark, f"{self.path}/_writer.json")
        if not writer_file.exists():
            writer_file.write_json(writer_id)
        elif writer_file.read_json() != writer_id:
            raise StorageError(
                f"{self.path} was written under another checkpoint: restore that, or use a new folder"
            )

    def load_once(self, build_df: Callable[[], DataFrame]) -> None:
        """Write the initial load, which must have one row per key. Once it succeeds, `build_df` is not called again."""
        if not self._first_load():
            self._describe()
            self._write_folder(build_df().selectExpr(*self.columns), "base")

    def write(self, rows: DataFrame, batch_id: int | None = None) -> int:
        """Write rows, one per key, under `batch_id` or the next batch ID, and return the ID used.

        Writing a batch that is already committed is a no-op.
        """
        folders = self._folders()
        next_batch_id = folders[-1].last + 1 if folders else 0
        batch_id = next_batch_id if batch_id is None else batch_id
        if batch_id < next_batch_id:
            return batch_id
        if not folders and not self._first_load():
            self._describe()
        self._fold(folders)
        # A string literal is not inlined by codegen, so all batches reuse the same generated code.
        self._add(
            rows.selectExpr(*self.columns, f"'{batch_id:016d}' AS {_BATCH}"),
            f"batch-{batch_id}-{batch_id}-0",
        )
        return batch_id

    def read(
        self,
        before: int | None = None,
        only: KeyFilter = lambda rows: rows,
        months: Sequence[int] | None = None,
        *,
        is_lookup: bool = False,
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding the in-progress batch `before`.

        `only` filters rows on their key columns. It is applied before deduplication, so the rest of the table is
        not shuffled. For a monthly table, `months` prunes the partitions to read.

        To avoid sorting a large base, it is anti-joined with the upserts, which scans the upserts twice. Set
        `is_lookup` if `only` keeps just one batch's keys: base and upserts then share one scan, and `only` runs once.
        """
        base, folders = self._base_and_later(self._folders(before))
        return self._current(base, folders, only, months, is_lookup).selectExpr(
            *self.columns
        )

    def has_batch(self, batch_id: int) -> bool:
        """Return whether `write` would treat this batch as a retry and skip computing its rows."""
        return any(folder.last >= batch_id for folder in self._folders())

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows of a single batch that has not been compacted yet, such as the latest one."""
        return self._scan(
            [f.name for f in self._folders() if f.first == batch_id == f.last]
        ).drop(_BATCH)

    def _current(
        self,
        base: list[str],
        folders: list[_Folder],
        only: KeyFilter = lambda rows: rows,
        months: Sequence[int] | None = None,
        is_lookup: bool = False,
    ) -> DataFrame:
        names = [folder.name for folder in folders]
        if is_lookup:
            # Rows from the initial load have a null batch ID, so any upsert takes precedence over them.
            base, names = [], base + names
        versions = self._scan(names, months)
        if names:
            versions = only(versions)
        rows = (
            last_n_per_key(versions, self.keys, [_BATCH], 1)
            if self.keys and len(names) > 1
            else versions
        )
        if not base:
            return rows
        base_df = only(self._scan(base, months))
        return rows.unionByName(
            base_df.join(versions, self.keys, "left_anti")
            if self.keys and folders
            else base_df
        )

    def _first_load(self) -> list[str]:
        return [
            path.rsplit("/", 1)[1]
            for path in self._location.complete_folders("base-*")[:1]
        ]

    def _base_and_later(
        self, folders: list[_Folder]
    ) -> tuple[list[str], list[_Folder]]:
        if folders and folders[0].is_whole:
            return [folders[0].name], folders[1:]
        return self._first_load(), folders

    def _folders(self, before: int | None = None) -> list[_Folder]:
        """Return the minimal set of complete folders that covers each batch exactly once, oldest first."""
        selected: list[_Folder] = []
        for folder in sorted(
            map(_Folder.at, self._location.glob("batch-*")),
            key=lambda f: (f.first, -f.last),
        ):
            eligible = (before is None or folder.last < before) and (
                not selected or folder.first > selected[-1].last
            )
            if eligible and self._location.complete_folders(folder.name):
                selected.append(folder)
        return selected

    def _fold(self, folders: list[_Folder]) -> None:
        """Run tiered compaction, so that a row is rewritten once for every 16x growth of the table.

        If the upserts have reached `COMPACTION_THRESHOLD` by then, they are all merged into a new base instead, since
        every read joins them with the base. Replaced folders written by this instance are deleted after the retention
        period.
        """
        base, deltas = self._base_and_later(folders)
        tiers = (
            list(group)
            for _, group in itertools.groupby(
                deltas, key=lambda folder: folder.times_folded
            )
        )
        full_tiers = [tier for tier in tiers if len(tier) >= FOLD_AFTER]
        upserts = [folder.name for folder in deltas]
        if (
            full_tiers
            and base
            and self.keys
            and self._bytes(upserts) >= COMPACTION_THRESHOLD * self._bytes(base)
        ):
            self._replace(folders, self._current(base, deltas), "0-whole")
        else:
            for tier in full_tiers:
                self._replace(
                    tier, self._current([], tier), str(tier[0].times_folded + 1)
                )
        for folder, compacted_at in list(self._folded_at.items()):
            if time.monotonic() - compacted_at >= KEEP_FOLDED_SECONDS:
                self._written.pop(folder).delete()
                del self._folded_at[folder]

    def _replace(self, folders: list[_Folder], rows: DataFrame, kind: str) -> None:
        if self.monthly or self.keys:
            rows = rows.repartitionByRange(
                *([month_number("bar_ts"), *BAR_KEY] if self.monthly else self.keys)
            )
        self._add(rows, f"batch-{folders[0].first}-{folders[-1].last}-{kind}")
        self._folded_at |= {
            folder: time.monotonic() for folder in folders if folder in self._written
        }

    def _bytes(self, names: Sequence[str]) -> int:
        return sum(
            Location(self.spark, f"{self.path}/{name}").total_bytes() for name in names
        )

    def _add(self, rows: DataFrame, name: str) -> None:
        folder = self._write_folder(rows, name)
        self._written[_Folder.at(folder.path)] = folder

    def _write_folder(self, rows: DataFrame, name: str) -> ManagedFolder:
        folder = ManagedFolder(self.spark, f"{self.path}/{name}")
        if self.monthly:
            by_month = rows.withColumn(
                "month", month_number("bar_ts")
            ).sortWithinPartitions("month", *BAR_KEY)
            by_month.write.options(**_SMALL_PAGE_OPTIONS).parquet(
                folder.path, partitionBy="month"
            )
        elif self.keys:
            rows.sortWithinPartitions(*self.keys).write.options(
                **_SMALL_PAGE_OPTIONS
            ).parquet(folder.path)
        else:
            rows.write.parquet(folder.path)
        folder.mark_complete()
        return folder

    def _scan(
        self, names: Sequence[str], months: Sequence[int] | None = None
    ) -> DataFrame:
        if names and months is not None:
            pattern = f"{{{','.join(names)}}}/month={{{','.join(map(str, months))}}}"
            names = [pattern] if months and self._location.has_match(pattern) else []
        if not names:
            return self.spark.createDataFrame([], self._stored_schema).limit(0)
        paths = (f"{self.path}/{name}" for name in names)
        return self.spark.read.schema(self._stored_schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _describe(self) -> None:
        metadata = {"schema": self.schema, "keys": self.keys, "monthly": self.monthly}
        Location(self.spark, f"{self.path}/_table.json").write_json(metadata)
