"""Upserts on plain Parquet that write only changed rows and read only the affected buckets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from curbline.operators.lookup import Lookup
from curbline.operators.skew import latest_per_key
from curbline.schemas import INT, build_schema
from curbline.session import shuffle_partition_count
from curbline.sources.hadoop import FileStore
from curbline.sources.parts import PART_COLUMN, MultipartTable

UPDATES_PER_SNAPSHOT = 20

_BUCKET_COLUMN = "_bucket"


class KeyedTable:
    """A merge-on-read table: a snapshot plus numbered updates that replace all rows of their keys.

    The ``version`` columns order each key's changes, with null as oldest, so late and duplicate
    changes are safe. Key comparison is null-safe. Rows are hash-bucketed by key. The bucket count
    is fixed at table creation to ``n_buckets``, or by default the shuffle partition count. Every
    ``updates_per_snapshot`` updates, the affected buckets are compacted into a new snapshot. Files
    are never rewritten or deleted, so all earlier table versions (editions) stay readable.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        version: Sequence[str],
        updates_per_snapshot: int = UPDATES_PER_SNAPSHOT,
        n_buckets: int | None = None,
    ):
        self.keys = list(keys)
        self.version = list(version)
        self._updates_per_snapshot = updates_per_snapshot
        bucketed_schema = build_schema(schema, **{_BUCKET_COLUMN: INT})
        self._snapshots = MultipartTable(
            spark, f"{path}/snapshots", bucketed_schema, _BUCKET_COLUMN
        )
        self._updates = MultipartTable(
            spark, f"{path}/updates", bucketed_schema, _BUCKET_COLUMN
        )

        file_store = FileStore(spark, path)
        stored_counts = file_store.partition_numbers(path, "n_buckets")
        self._n_buckets = (
            stored_counts[0]
            if stored_counts
            else n_buckets or shuffle_partition_count(spark)
        )
        file_store.make_folder(f"{path}/n_buckets={self._n_buckets}")
        typed_keys = [col(key).cast(schema[key].dataType) for key in keys]
        self._bucket = pmod(xxhash64(*typed_keys), lit(self._n_buckets)).cast("int")

    def _layers(self, edition: int | None = None) -> tuple[list[int], list[int]]:
        """Return the part numbers of the edition's snapshot, if any, and its subsequent updates."""

        def filter_visible(parts: list[int]) -> list[int]:
            return [part for part in parts if edition is None or part <= edition]

        snapshot = filter_visible(self._snapshots.finished())[-1:]
        return snapshot, filter_visible(
            self._updates.finished(after=max(snapshot, default=0))
        )

    def _same_key(self, left: str, right: str) -> list[Column]:
        return [
            col(f"{left}.{key}").eqNullSafe(col(f"{right}.{key}")) for key in self.keys
        ]

    @property
    def edition(self) -> int:
        """The current table version, equal to the number of committed updates."""
        snapshot, updates = self._layers()
        return max(snapshot + updates, default=0)

    @property
    def is_new(self) -> bool:
        """Whether the table has no committed snapshots or updates."""
        return not any(self._layers())

    def _buckets_of(self, keys_df: DataFrame | None) -> set[int]:
        """Return the buckets the keys hash to, or all buckets if ``keys_df`` is None."""
        if keys_df is None or self._n_buckets == 1:
            return set(range(self._n_buckets))
        return set(keys_df.agg(collect_set(self._bucket)).first()[0])

    def _write(self, table: MultipartTable, part_number: int, df: DataFrame) -> None:
        table.write(
            part_number,
            df.withColumn(_BUCKET_COLUMN, self._bucket).hint(
                "rebalance", _BUCKET_COLUMN
            ),
        )

    def _stored(
        self, edition: int | None, buckets: set[int]
    ) -> tuple[DataFrame, DataFrame]:
        """Read each given bucket's latest snapshot rows and its subsequent updates."""
        snapshot, updates = self._layers(edition)
        snapshot_parts = []
        is_latest = lit(False)
        remaining_buckets = set(buckets)
        for part in reversed(self._snapshots.finished() if snapshot else []):
            if remaining_buckets and part <= snapshot[0]:
                found_buckets = remaining_buckets.intersection(
                    self._snapshots.partitions(part)
                )
                if found_buckets:
                    is_latest |= (col(PART_COLUMN) == part) & col(_BUCKET_COLUMN).isin(
                        found_buckets
                    )
                    snapshot_parts.append(part)
                    remaining_buckets -= found_buckets
        updates_df = self._updates.read_parts(updates).where(
            col(_BUCKET_COLUMN).isin(buckets)
        )
        return self._snapshots.read_parts(snapshot_parts).where(is_latest), updates_df

    def _read(self, edition: int | None, buckets: set[int]) -> DataFrame:
        snapshot_df, updates_df = self._stored(edition, buckets)
        merged_df = snapshot_df.unionByName(updates_df)
        if sum(map(len, self._layers(edition))) > 1:
            latest_parts = Lookup.of(
                updates_df.groupBy(*self.keys).agg(F.max(PART_COLUMN).alias("_newest"))
            )
            is_superseded = [
                *self._same_key("stored", "change"),
                col(PART_COLUMN) < col("_newest"),
            ]
            # Rows that cannot match an update bypass the join to avoid being shuffled.
            maybe_updated_df, unchanged_df = latest_parts.divide(snapshot_df, self.keys)
            candidates_df = maybe_updated_df.unionByName(updates_df).alias("stored")
            merged_df = candidates_df.join(
                latest_parts.table.alias("change"), is_superseded, "left_anti"
            ).union(unchanged_df)
        return merged_df.drop(PART_COLUMN, _BUCKET_COLUMN)

    def start(self, df: DataFrame) -> None:
        """Write the initial snapshot (edition 0), unless the table already exists."""
        if self.is_new:
            self._write(self._snapshots, 0, df)

    def read(
        self, edition: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the current or given edition, optionally pruned to the ``near`` keys' buckets."""
        return self._read(edition, self._buckets_of(near))

    def rows_of(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the given keys."""
        stored_df = self.read(near=keys_df).alias("stored")
        return stored_df.join(
            keys_df.alias("wanted"), self._same_key("stored", "wanted"), "left_semi"
        )

    def newer(self, changes_df: DataFrame) -> Lookup:
        """Return the latest change per key, if it is newer than the stored version."""
        latest_changes = Lookup.of(latest_per_key(changes_df, self.keys, self.version))
        if not latest_changes.n_rows or self.is_new:
            return latest_changes
        snapshot_df, updates_df = self._stored(
            None, self._buckets_of(latest_changes.table)
        )
        stored_df = latest_changes.prefilter(
            snapshot_df.unionByName(updates_df), self.keys
        ).alias("stored")
        stored_version, change_version = (
            struct([f"{side}.{name}" for name in self.version])
            for side in ("stored", "change")
        )
        is_stale = [
            *self._same_key("change", "stored"),
            stored_version >= change_version,
        ]
        return Lookup.of(
            latest_changes.table.alias("change").join(stored_df, is_stale, "left_anti")
        )

    def put(self, df: DataFrame) -> None:
        """Replace all rows for the keys in ``df``, creating one new edition."""
        snapshot, updates = self._layers()
        updates.append(max(snapshot + updates, default=0) + 1)
        self._write(self._updates, updates[-1], df)
        if len(updates) >= self._updates_per_snapshot:
            affected_buckets = {
                bucket for part in updates for bucket in self._updates.partitions(part)
            }
            self._write(
                self._snapshots, updates[-1], self._read(None, affected_buckets)
            )

    def merge(self, changes_df: DataFrame) -> None:
        """Upsert the latest row per key, skipping the write if all changes are stale."""
        newer_changes = self.newer(changes_df)
        if newer_changes.n_rows:
            self.put(newer_changes.table)
