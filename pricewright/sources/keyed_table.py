"""A merge-on-read Parquet table whose upsert cost scales with the changes, not the table size."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pricewright.operators.merging import get_latest_per_key, upsert_changes
from pricewright.sources import files

# A subfolder holds a full snapshot, one upsert's changes, or the compacted changes since the snapshot.
_SNAPSHOT, _CHANGES, _COMBINED = _KINDS = ("snapshot", "changes", "combined")


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per ``key``: the row with the highest ``version`` written so far.

    The folder holds a snapshot and subsequent change sets, which ``read`` merges. Each write goes
    to a new subfolder that becomes visible only once it has a completion marker, so an interrupted
    write leaves the table unchanged. Upserts are idempotent. Files are never deleted automatically;
    subfolders older than the latest snapshot are safe to remove. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    key: Sequence[str]
    version: Sequence[str]
    max_change_sets: int = 32

    def exists(self) -> bool:
        return bool(self._current_folders())

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must have unique keys."""
        self._write(df, _SNAPSHOT)

    def upsert(self, changes_df: DataFrame) -> None:
        """Insert new keys and update existing keys for which ``changes_df`` has a higher version."""
        n_folders = len(self._current_folders())
        latest_df = get_latest_per_key(changes_df, self.key, self.version)
        self._write(latest_df, _CHANGES if n_folders else _SNAPSHOT)
        if n_folders >= self.max_change_sets:
            self._compact()

    def read(self) -> DataFrame:
        folders = self._current_folders()
        if not folders:
            raise FileNotFoundError(f"No table has been written to {self.path}.")
        snapshot_df = self.spark.read.parquet(folders[0])
        if len(folders) == 1:
            return snapshot_df
        changes_df = self.spark.read.schema(snapshot_df.schema).parquet(*folders[1:])
        return upsert_changes(snapshot_df, changes_df, self.key, self.version)

    def _compact(self) -> None:
        """Compact the change sets. Rewrite the full table only once they reach the snapshot's size."""
        snapshot_folder, *change_folders = self._current_folders()
        change_bytes = sum(
            files.size_in_bytes(self.spark, folder) for folder in change_folders
        )
        if change_bytes >= files.size_in_bytes(self.spark, snapshot_folder):
            self.replace(self.read())
        else:
            changes_df = self.spark.read.parquet(*change_folders)
            self._write(
                get_latest_per_key(changes_df, self.key, self.version), _COMBINED
            )

    def _names(self) -> list[str]:
        return [
            name
            for name in files.list_names(self.spark, self.path)
            if name.endswith(_KINDS)
        ]

    def _current_folders(self) -> list[str]:
        """Return the latest committed snapshot folder, followed by committed change sets not yet superseded."""
        folders, allowed_suffixes = [], _KINDS
        for name in reversed(self._names()):
            if name.endswith(allowed_suffixes) and files.is_done(
                self.spark, f"{self.path}/{name}"
            ):
                folders.append(f"{self.path}/{name}")
                if name.endswith(_SNAPSHOT):
                    break
                if name.endswith(_COMBINED):
                    allowed_suffixes = _SNAPSHOT
        return folders[::-1]

    def _write(self, df: DataFrame, kind: str) -> None:
        sequence_number = 1 + max(
            (int(name.split("-")[0]) for name in self._names()), default=0
        )
        folder = f"{self.path}/{sequence_number:010d}-{kind}"
        df.write.parquet(folder)
        files.mark_done(self.spark, folder)
