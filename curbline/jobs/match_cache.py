"""Geocode with a persistent cache so that each address is matched only once."""

from concurrent.futures import wait

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    lit,
    unix_date,
    when,
)
from pyspark.sql.types import StructType

from curbline.functions.dates import utc_month
from curbline.functions.text import is_blank
from curbline.geocoder.candidates import find_candidates
from curbline.geocoder.geocode import validate_input, match_status
from curbline.geocoder.index import StreetIndex
from curbline.geocoder.parse import (
    ADDRESS_KEY,
    PACKED_ADDRESS,
    address_key,
    distinct_addresses,
    pack_parts,
    with_packed_parts,
)
from curbline.geocoder.ranking import keep_best_matches
from curbline.operators.lookup import Lookup
from curbline.operators.skew import row_hash, salted_join
from curbline.schemas import (
    BYTES,
    DATE,
    BOOLEAN,
    MATCH,
    MATCH_WITH_STATUS,
    conform_to_schema,
    empty_frame,
    build_schema,
)
from curbline.session import run_in_background
from curbline.sources.hadoop import FileStore
from curbline.sources.parts import (
    PART_COLUMN,
    MultipartTable,
    is_complete,
    write_marked,
)
from curbline.workspace import Workspace, materialize

_CACHE_ENTRY_SCHEMA = build_schema(**{ADDRESS_KEY: BYTES}, is_first=BOOLEAN)
_CACHE_USAGE_SCHEMA = build_schema(batch_month=DATE, was_missed=BOOLEAN)
CACHE_SCHEMA = build_schema(_CACHE_ENTRY_SCHEMA, MATCH)

# A month is encoded as its first day in days since the epoch; null timestamps sort first.
_MONTH_COLUMN = "_month"
_NULL_MONTH_SENTINEL = -(2**31)


class MonthlyGeocoder:
    """Geocodes records in batches by the UTC month of ``recorded_at``, using a cache in ``folder``.

    The cache is keyed by parsed address and includes unmatched addresses. It is valid for only one
    version of the street data. Output is stored by month and delivery, so late-arriving records
    are appended to their month and reprocessing a delivery is idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str, index: StreetIndex):
        self._spark = spark
        self._index = index
        self._files = FileStore(spark, folder)
        self._rows_path = f"{folder}/rows"
        self.cache = MultipartTable(spark, f"{folder}/cache", CACHE_SCHEMA)

    def run(self, records: DataFrame, delivery: int | None = None) -> DataFrame:
        """Geocode records with a non-blank address, month by month, and return all stored rows.

        Without a ``delivery`` number, each monthly batch is identified by its content hash.
        """
        validate_input(records, *_CACHE_ENTRY_SCHEMA.names, *_CACHE_USAGE_SCHEMA.names)
        output_schema = build_schema(
            records.schema, _CACHE_ENTRY_SCHEMA, MATCH_WITH_STATUS, _CACHE_USAGE_SCHEMA
        )
        staged = self._divide_by_month(records.where(~is_blank("address")))
        content_hash = F.sum(row_hash(records).cast("decimal(38, 0)"))
        paths_by_month = {
            month: f"{self._rows_path}/{month}_{digest if delivery is None else delivery}"
            for month, digest in sorted(
                staged.groupBy(_MONTH_COLUMN).agg(content_hash).collect()
            )
        }
        self._store(staged, paths_by_month, output_schema)
        existing_paths = [
            f"{self._rows_path}/{name}" for name in self._files.names(self._rows_path)
        ]
        if completed_paths := [
            path for path in existing_paths if is_complete(self._files, path)
        ]:
            return self._spark.read.schema(output_schema).parquet(*completed_paths)
        return empty_frame(self._spark, output_schema)

    def _store(
        self, staged: DataFrame, paths_by_month: dict[int, str], schema: StructType
    ) -> None:
        """Geocode each incomplete month, writing it in the background while the next is matched."""
        write_futures = []
        try:
            for month, path in paths_by_month.items():
                if not is_complete(self._files, path):
                    geocoded = conform_to_schema(
                        self._geocode(staged.where(col(_MONTH_COLUMN) == month)), schema
                    )
                    write_futures.append(
                        run_in_background(self._spark, write_marked, geocoded, path)
                    )
        finally:
            wait(write_futures)
        for future in write_futures:
            future.result()

    def _divide_by_month(self, records: DataFrame) -> DataFrame:
        """Stage the parsed records, partitioned by month so that each batch reads one partition."""
        month = coalesce(unix_date(utc_month("recorded_at")), lit(_NULL_MONTH_SENTINEL))
        parsed = with_packed_parts(records, self._index.suffixes).withColumn(
            _MONTH_COLUMN, month
        )
        staging_path = Workspace(self._spark, "monthly_batches").path("backlog")
        write_marked(parsed, staging_path, _MONTH_COLUMN)
        return self._spark.read.schema(parsed.schema).parquet(staging_path)

    def _geocode(self, batch: DataFrame) -> DataFrame:
        """Geocode one monthly batch. The cache is read once, filtered to the batch's keys."""
        keys = Lookup.of(
            distinct_addresses(batch).withColumn(ADDRESS_KEY, address_key())
        )
        batch = batch.withColumn(ADDRESS_KEY, address_key())
        cached_entries = materialize(keys.prefilter(self.cache.read(), [ADDRESS_KEY]))
        new_entries = self._learn(
            Lookup.of(keys.table.join(cached_entries, ADDRESS_KEY, "left_anti"))
        )
        hits = cached_entries.withColumn("was_missed", lit(False))
        misses = new_entries.withColumn("was_missed", lit(True))
        month_start = date_from_unix_date(
            when(col(_MONTH_COLUMN) != _NULL_MONTH_SENTINEL, col(_MONTH_COLUMN))
        )
        joined = salted_join(
            batch, hits.union(misses), [ADDRESS_KEY], key_counts=keys.table
        )
        return joined.withColumns(
            {"match_status": match_status(), "batch_month": month_start}
        )

    def _learn(self, misses: Lookup) -> DataFrame:
        """Match uncached addresses, append the results to the cache and return the new entries."""
        if not misses.n_rows:
            return empty_frame(self._spark, CACHE_SCHEMA)
        candidates = find_candidates(misses.table, self._index)
        # Hashes don't compress, so compute them only after the last shuffle.
        matches = keep_best_matches(
            candidates.withColumn(PACKED_ADDRESS, pack_parts("written.")),
            [PACKED_ADDRESS],
        )
        joined = misses.table.select(PACKED_ADDRESS).join(
            matches, PACKED_ADDRESS, "left"
        )
        entries = joined.withColumn(ADDRESS_KEY, address_key())
        part_number = self.cache.next_number()
        self.cache.write(part_number, entries.fillna({"is_first": True}))
        return self.cache.read_parts([part_number]).drop(PART_COLUMN)


def summarize_cache_usage(geocoded: DataFrame) -> DataFrame:
    """Count records, keys, cache misses and matched records per month of ``MonthlyGeocoder`` output."""
    key_stats = (
        geocoded.where("is_first")
        .groupBy("batch_month", ADDRESS_KEY)
        .agg(
            count("*").alias("n_rows"),
            bool_or("was_missed").alias("was_missed"),
            count("score").alias("n_matched_rows"),
        )
    )
    return key_stats.groupBy("batch_month").agg(
        F.sum("n_rows").alias("n_rows"),
        count("*").alias("n_keys"),
        count_if("was_missed").alias("n_new_keys"),
        F.sum("n_matched_rows").alias("n_matched_rows"),
    )
