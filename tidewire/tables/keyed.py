"""A merge-on-read table that supports upserts by key."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from tidewire.operators.keys import (
    first_per_key,
    null_safe_semi_join,
    null_safe_anti_join,
)
from tidewire.tables.buckets import (
    KEY_HASH_COLUMN,
    repartition_by_bucket,
    lookup_by_key_hash,
    save_buckets,
)
from tidewire.tables.loads import Load, LoadFolder

_SNAPSHOT_PREFIX = "snapshot."
_CHANGES_PREFIX = "changes."
_MERGED_PREFIX = "merged."
_LOAD_NUMBER_COLUMN = "_load_number"

# Ratio of change rows to snapshot rows at which compaction rewrites the snapshot.
_REWRITE_RATIO = 0.1
_MAX_BUCKETS = 100_000


class KeyedTable:
    """A Parquet snapshot plus incremental changes, so that write cost scales with the number of changed rows.

    After ``compact_after`` writes, compaction merges the changes or, if they are large, writes a new snapshot.
    Snapshots have one bucket per shuffle partition, so key lookups never shuffle them.
    Files are immutable, so readers are isolated from in-progress and failed writes. Key matching is null-safe.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | str | None = None,
        compact_after: int = 100,
    ):
        if not keys:
            raise ValueError("A keyed table needs at least one key column")
        self.keys = list(keys)
        self.compact_after = compact_after
        self._folder = LoadFolder(spark, path, schema)

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df`` if it does not exist."""
        if self._folder.has():
            return
        if df.isEmpty():
            # Empty buckets produce no files, so use an unbucketed write to preserve the schema.
            self._folder.append(df, f"{_CHANGES_PREFIX}first")
        else:
            self._write_snapshot(df, "first")

    def last_label(self, pattern: str = "*") -> str | None:
        """Return the label of the latest write matching a glob pattern, or ``None`` if there is no match."""
        change_loads = self._folder.newest_first(f"{_CHANGES_PREFIX}{pattern}")
        return next(
            (load.label.removeprefix(_CHANGES_PREFIX) for load in change_loads), None
        )

    def has(self, label: str) -> bool:
        return self._folder.has(f"{_CHANGES_PREFIX}{label}")

    def upsert(self, df: DataFrame, label: str) -> bool:
        """Upsert ``df`` (at most one row per key) unless ``label`` already exists. Return whether it was written."""
        if not self._folder.append(df, f"{_CHANGES_PREFIX}{label}"):
            return False
        if len(self._current_loads()) > self.compact_after:
            self._compact(label)
        return True

    def read(self, wanted: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in ``wanted``."""
        return self._newest_rows(self._current_loads(), wanted)

    def _newest_rows(
        self, loads: list[Load], wanted: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key across ``loads``. The first load is large, so it is excluded from ranking."""

        def read_loads(selected_loads: list[Load]) -> DataFrame:
            df = self._folder.read(selected_loads, _LOAD_NUMBER_COLUMN)
            if wanted is None:
                return df.drop(KEY_HASH_COLUMN)
            if selected_loads and selected_loads[0].label.startswith(_SNAPSHOT_PREFIX):
                num_buckets = int(selected_loads[0].label.rpartition(".")[2])
                matched_df = lookup_by_key_hash(
                    df.drop(KEY_HASH_COLUMN, _LOAD_NUMBER_COLUMN).schema,
                    selected_loads[0].path,
                    num_buckets,
                    wanted,
                    self.keys,
                )
                df = matched_df.withColumn(
                    _LOAD_NUMBER_COLUMN, lit(selected_loads[0].number)
                )
            return null_safe_semi_join(df, wanted, self.keys)

        df = read_loads(loads[:1])
        if len(loads) > 1:
            changes_df = read_loads(loads[1:])
            latest_changes_df = first_per_key(
                changes_df, self.keys, [desc(_LOAD_NUMBER_COLUMN)]
            )
            df = null_safe_anti_join(df, changes_df, self.keys).unionByName(
                latest_changes_df
            )
        return df.drop(_LOAD_NUMBER_COLUMN)

    def _compact(self, label: str) -> None:
        base_load, *change_loads = loads = self._current_loads()
        below_rewrite_threshold = (
            self._folder.read(change_loads).count()
            < _REWRITE_RATIO * self._folder.read([base_load]).count()
        )
        if base_load.label.startswith(_SNAPSHOT_PREFIX) and below_rewrite_threshold:
            self._folder.append(
                self._newest_rows(change_loads), f"{_MERGED_PREFIX}{label}"
            )
        else:
            self._write_snapshot(self._newest_rows(loads), label)

    def _write_snapshot(self, df: DataFrame, label: str) -> None:
        spark = df.sparkSession
        num_buckets = min(
            int(spark.conf.get("spark.sql.shuffle.partitions")), _MAX_BUCKETS
        )
        save = partial(save_buckets, spark, num_buckets)
        self._folder.append(
            repartition_by_bucket(df, self.keys, num_buckets),
            f"{_SNAPSHOT_PREFIX}{label}.{num_buckets}",
            save=save,
        )

    def _current_loads(self) -> list[Load]:
        """Return the latest snapshot, the latest merged changes after it, and any subsequent changes, in that order."""
        loads = []
        for load in self._folder.newest_first():
            loads.append(load)
            if load.label.startswith(_MERGED_PREFIX):
                loads.append(next(self._folder.newest_first(f"{_SNAPSHOT_PREFIX}*")))
            if not load.label.startswith(_CHANGES_PREFIX):
                break
        return loads[::-1]
