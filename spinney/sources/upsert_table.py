"""A keyed, merge-on-read Parquet table that supports upserts without a full rewrite.

Each upsert writes only its own rows to a new numbered folder, which becomes visible once Spark
commits it. Readers take the latest row per key. An interrupted upsert therefore leaves the table
unchanged, upserts are idempotent, and no file is ever overwritten.
Concurrent writers are not supported.

Compaction is size-tiered: when there are too many folders, the newest are merged, and an older one
is included only if it is not much larger than their combined size. Small changes thus never rewrite
a large table, and write amplification is logarithmic in the table size.
"""

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from spinney.functions.columns import column
from spinney.operators.frames import latest_per_key, create_local_df, union_all
from spinney.storage import (
    broadcast_if_small,
    is_committed,
    list_folder,
    remove_own_folder,
    get_table_size_bytes,
    write_table,
)

MERGE_SIZE_RATIO = 2
MAX_BROADCAST_KEYS = 1_000_000

_CHANGES = "changes"
_MERGED = "merged"
_SNAPSHOT = "snapshot"


@dataclass(frozen=True)
class UpsertTable:
    """A table stored at ``path``, with ``keys`` as its primary key.

    The last write wins, unless a ``version`` column is set: then a row is replaced only by one with
    an equal or higher version. Readers open at most ``compact_after`` folders. A folder written by this
    instance is deleted ``expire_after`` commits after it was compacted; None disables expiration.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: tuple[str, ...]
    version: str | None = None
    compact_after: int = 16
    expire_after: int | None = 64
    _own: dict[str, int | None] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in ``only``. Valid until their folders expire."""
        return self._latest(self._live_folders(), only)

    def upsert(self, changes: DataFrame) -> None:
        """Insert or replace rows. Keys must be unique within ``changes``."""
        live_folders = self._live_folders()
        live_folders.append(
            self._write(
                changes.to(StructType.fromDDL(self.schema)), live_folders, _CHANGES
            )
        )
        if len(live_folders) > self.compact_after:
            sizes = [
                get_table_size_bytes(self.spark, f"{self.path}/{name}")
                for name in live_folders
            ]
            start = self.compact_after // 2
            while start and sizes[start - 1] <= MERGE_SIZE_RATIO * sum(sizes[start:]):
                start -= 1
            self._merge(live_folders, start)

    def compact(self) -> None:
        """Write the current rows as a snapshot, after which readers skip all earlier folders."""
        self._merge(self._live_folders(), 0)

    def superseded_folders(self) -> list[str]:
        """List folders that new readers skip. The table owner must delete those left by earlier runs."""
        live_folders = self._live_folders()
        superseded = [
            name
            for name in self._folders()
            if live_folders and name < live_folders[-1] and name not in live_folders
        ]
        return [f"{self.path}/{name}" for name in superseded]

    def _latest(self, folders: list[str], only: DataFrame | None = None) -> DataFrame:
        if not folders:
            return create_local_df(self.spark, [], self.schema)
        dfs = [
            self.spark.read.schema(self.schema).parquet(f"{self.path}/{name}")
            for name in folders
        ]
        history = union_all(
            df.withColumn("_upsert_no", lit(upsert_no))
            for upsert_no, df in enumerate(dfs)
        )
        if only is not None:
            lookup_keys = only.select(
                struct(*map(column, self.keys)).alias("_wanted")
            ).distinct()
            join_condition = struct(*map(column, self.keys)) == col("_wanted")
            history = history.join(
                broadcast_if_small(lookup_keys, MAX_BROADCAST_KEYS),
                join_condition,
                "left_semi",
            )
        if len(dfs) > 1:
            order_cols = (
                [self.version, "_upsert_no"] if self.version else ["_upsert_no"]
            )
            history = latest_per_key(history, self.keys, order_cols)
        return history.drop("_upsert_no")

    def _merge(self, live_folders: list[str], start: int) -> None:
        """Compact ``live_folders[start:]`` into one folder, and delete expired folders written by this instance."""
        kind = (
            f"{_MERGED}-{_parse_first_upsert_number(live_folders[start])}"
            if start
            else _SNAPSHOT
        )
        upsert_no = _parse_upsert_number(
            self._write(self._latest(live_folders[start:]), live_folders, kind)
        )
        self._own.update(
            {name: upsert_no for name in live_folders[start:] if name in self._own}
        )
        for name, merged_at in list(self._own.items()):
            if (
                None not in (merged_at, self.expire_after)
                and upsert_no - merged_at >= self.expire_after
            ):
                remove_own_folder(self.spark, f"{self.path}/{name}")
                del self._own[name]

    def _folders(self) -> list[str]:
        return [
            name
            for name in list_folder(self.spark, self.path)
            if name.split("-")[0].isdigit()
        ]

    def _live_folders(self) -> list[str]:
        """List committed folders, oldest first. Those compacted into a newer one are skipped without being opened."""
        live_folders: list[str] = []
        for name in reversed(self._folders()):
            if (
                not live_folders
                or _parse_upsert_number(name)
                < _parse_first_upsert_number(live_folders[0])
            ) and is_committed(self.spark, f"{self.path}/{name}"):
                live_folders.insert(0, name)
        return live_folders

    def _write(self, df: DataFrame, live_folders: list[str], kind: str) -> str:
        name = f"{_parse_upsert_number(live_folders[-1]) + 1 if live_folders else 1:010d}-{kind}-{uuid.uuid4().hex}"
        write_table(df, f"{self.path}/{name}")
        self._own[name] = None
        return name


def _parse_upsert_number(folder: str) -> int:
    return int(folder.split("-")[0])


def _parse_first_upsert_number(folder: str) -> int:
    """Return the number of the earliest upsert that a folder contains."""
    upsert_no, kind, merged_from, *_ = folder.split("-")
    return int({_CHANGES: upsert_no, _MERGED: merged_from, _SNAPSHOT: 0}[kind])
