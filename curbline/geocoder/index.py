"""The street index used for matching, built once and reused across runs."""

from concurrent.futures import Future
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, isnotnull, isnull

from curbline.geocoder.centroids import block_centroids
from curbline.geocoder.sides import (
    STATE_KEY,
    partition_by_state,
    state_key,
    street_sides,
)
from curbline.geocoder.suffixes import SuffixLookup, load_suffixes
from curbline.schemas import STREET_SEGMENTS, TEXT, empty_frame, build_schema
from curbline.session import run_in_background
from curbline.sources.hadoop import replacing
from curbline.workspace import materialize, shared_folder

_SIDE_SORT_COLUMNS = ("zip", "street", "from_num")


@dataclass
class StreetIndex:
    """Street sides and their centroids, held as distributed tables that are joined, never copied."""

    suffixes: SuffixLookup
    sides: DataFrame
    centroids: DataFrame

    @classmethod
    def build(cls, segments: DataFrame, suffixes: SuffixLookup) -> "StreetIndex":
        """Index raw street segments in the background, so the caller can parse addresses meanwhile."""

        def build_index() -> StreetIndex:
            # Sort so adjacent rows share names and endpoints, which improves shuffle compression.
            sides = street_sides(segments, suffixes).sortWithinPartitions(
                *_SIDE_SORT_COLUMNS
            )
            return cls.from_sides(materialize(sides), suffixes)

        shared_folder(segments.sparkSession)
        return _PendingIndex(
            suffixes, run_in_background(segments.sparkSession, build_index)
        )

    @classmethod
    def from_sides(cls, sides: DataFrame, suffixes: SuffixLookup) -> "StreetIndex":
        """Build an index from a stored table of street sides."""
        return cls(suffixes, sides, materialize(block_centroids(sides)))

    @staticmethod
    def load(spark: SparkSession, folder: str) -> "StreetIndex":
        """Load a saved index. Each batch reads only the state partitions it needs."""
        suffixes = load_suffixes(spark.read.parquet(f"{folder}/suffixes"))
        empty_sides = street_sides(empty_frame(spark, STREET_SEGMENTS), suffixes)

        def read_table(name: str, template: DataFrame) -> DataFrame:
            schema = build_schema(template.schema, **{STATE_KEY: TEXT})
            return spark.read.schema(schema).parquet(f"{folder}/{name}")

        tables = read_table("sides", empty_sides), read_table(
            "centroids", block_centroids(empty_sides)
        )
        full_tables = [table.drop(STATE_KEY) for table in tables]
        return _SavedIndex(
            suffixes, *full_tables, tables, spark.read.parquet(f"{folder}/zip_states")
        )

    def save(self, folder: str) -> None:
        """Write the index, partitioned by state and clustered by block, fully replacing any old one."""
        with replacing(self.sides.sparkSession, folder) as path:
            for name, table in (
                ("sides", partition_by_state(self.sides, *_SIDE_SORT_COLUMNS)),
                ("centroids", partition_by_state(self.centroids, "block", "street")),
            ):
                table.write.parquet(f"{path}/{name}", partitionBy=STATE_KEY)
            zip_states = self.sides.select("zip", state_key(col("state"))).distinct()
            zip_states.write.parquet(f"{path}/zip_states")
            self.suffixes.table.write.parquet(f"{path}/suffixes")

    def near(self, parsed: DataFrame) -> "StreetIndex":
        """Return an index that covers at least every possible match for the parsed addresses."""
        return self

    @property
    def streets(self) -> DataFrame:
        """One centroid per block and street."""
        return self.centroids.where(isnotnull("street"))

    @property
    def areas(self) -> DataFrame:
        """One centroid per block."""
        return self.centroids.where(isnull("street"))


class _PendingIndex(StreetIndex):
    """An index still being built. Accessing its tables blocks until done, or raises the build error."""

    def __init__(self, suffixes: SuffixLookup, future: Future):
        self.suffixes = suffixes
        self._built = future

    @property
    def sides(self) -> DataFrame:
        return self._built.result().sides

    @property
    def centroids(self) -> DataFrame:
        return self._built.result().centroids


@dataclass
class _SavedIndex(StreetIndex):
    """A saved index: sides and centroids partitioned by ``STATE_KEY``, plus a zip-to-state mapping."""

    partitioned: tuple[DataFrame, DataFrame]
    zip_states: DataFrame

    def near(self, parsed: DataFrame) -> StreetIndex:
        """Prune partitions to the states that the addresses name or that their zips overlap."""
        address_states = parsed.dropna(subset="state").select(state_key(col("state")))
        states_from_zips = self.zip_states.join(
            parsed.select("zip").distinct(), "zip"
        ).drop("zip")
        (states,) = (
            address_states.union(states_from_zips).agg(collect_set(STATE_KEY)).first()
        )
        tables = [
            table.where(col(STATE_KEY).isin(states)) for table in self.partitioned
        ]
        return StreetIndex(self.suffixes, *[table.drop(STATE_KEY) for table in tables])
