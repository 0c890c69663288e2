"""Input tables in a data folder, each stored as a Parquet file or directory named after the table."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from curbline import schemas
from curbline.geocoder.candidates import find_candidates
from curbline.geocoder.index import StreetIndex
from curbline.geocoder.parse import parse_distinct
from curbline.geocoder.replies import parse_replies
from curbline.geocoder.sides import street_sides
from curbline.geocoder.suffixes import SuffixLookup, load_suffixes
from curbline.session import repartition_small_scan
from curbline.sources.hadoop import FileStore
from curbline.workspace import materialize

TABLES = {
    "addresses": schemas.ADDRESSES,
    "address_files": schemas.ADDRESS_FILES,
    "address_changes": schemas.ADDRESS_CHANGES,
    "street_segments": schemas.STREET_SEGMENTS,
    "segment_changes": schemas.SEGMENT_CHANGES,
    "street_suffixes": schemas.STREET_SUFFIXES,
    "geocoder_replies": schemas.GEOCODER_REPLIES,
    "match_reviews": schemas.MATCH_REVIEWS,
    "tagged_addresses": schemas.TAGGED_ADDRESSES,
}


@dataclass
class Dataset:
    """A data folder and the derived tables that most jobs need, each built lazily."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the path of the given table."""
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read the given table with its declared schema."""
        return self.spark.read.schema(TABLES[table]).parquet(self.path(table))

    def register(self, table: str, name: str) -> str:
        """Register the table in the catalog as an external table (no copy) and return ``name``."""
        path = FileStore(self.spark, self.path(table)).uri
        self.spark.catalog.createTable(name, path, "parquet", TABLES[table])
        return name

    @property
    def deliveries(self) -> DataFrame:
        """The delivered CSV files, repartitioned for parallel parsing."""
        return repartition_small_scan(self.read("address_files"))

    @property
    def log(self) -> DataFrame:
        """The external geocoder's call log, including duplicates, repartitioned for parsing."""
        return repartition_small_scan(self.read("geocoder_replies"))

    @property
    def calls(self) -> DataFrame:
        """The external geocoder's deduplicated calls, with parsed replies."""
        return parse_replies(self.read("geocoder_replies"))

    @cached_property
    def suffixes(self) -> SuffixLookup:
        """The street suffix lookups."""
        return load_suffixes(self.read("street_suffixes"))

    @cached_property
    def sides(self) -> DataFrame:
        """The street sides, materialized."""
        return materialize(street_sides(self.read("street_segments"), self.suffixes))

    @cached_property
    def index(self) -> StreetIndex:
        """The index of street sides and centroids. First access starts a background build."""
        return StreetIndex.build(self.read("street_segments"), self.suffixes)

    @cached_property
    def parsed(self) -> DataFrame:
        """The distinct address strings with ``n_rows`` and their parsed parts, materialized."""
        return materialize(parse_distinct(self.read("addresses"), self.suffixes))

    @cached_property
    def candidates(self) -> DataFrame:
        """The candidate matches for each distinct address string."""
        index = self.index
        return find_candidates(self.parsed, index)
