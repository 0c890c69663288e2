"""Build and validate the street reference data."""

from pyspark.sql import DataFrame, SparkSession

from curbline.analysis import streets as analysis
from curbline.dataset import Dataset
from curbline.geocoder.centroids import block_centroids
from curbline.geocoder.parse import parse_distinct
from curbline.geocoder.sides import block_type, street_sides
from curbline.jobs.lake import build_street_table
from curbline.workspace import Workspace

_CENTRE_COLUMNS = ("lat", "lon", "fips_county", "n_sides")


def _load_street_sides(dataset: Dataset) -> DataFrame:
    """Load street sides without materializing them, for jobs that read them only once."""
    return street_sides(dataset.read("street_segments"), dataset.suffixes)


def _load_parsed_addresses(dataset: Dataset) -> DataFrame:
    """Parse the distinct addresses for jobs that read them only once."""
    return parse_distinct(dataset.read("addresses"), dataset.suffixes)


def street_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the street sides table, partitioned by state."""
    dataset = Dataset(spark, data_dir)
    table = Workspace(spark, "streets").table("street_sides")
    return build_street_table(dataset.read("street_segments"), dataset.suffixes, table)


def segment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw segments, flagging the issues that exclude them from the street table."""
    return analysis.find_segment_problems(
        Dataset(spark, data_dir).read("street_segments")
    )


def street_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centroid and majority county of each street, per zip and per city."""
    centroids_df = block_centroids(_load_street_sides(Dataset(spark, data_dir))).where(
        "street IS NOT NULL"
    )
    return centroids_df.select(
        block_type().alias("block"), "zip", "state", "city", "street", *_CENTRE_COLUMNS
    )


def area_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centroid and majority county of each zip and each city."""
    centroids_df = block_centroids(_load_street_sides(Dataset(spark, data_dir))).where(
        "street IS NULL"
    )
    return centroids_df.select(
        block_type().alias("precision"), "zip", "state", "city", *_CENTRE_COLUMNS
    )


def zip_median_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zip's geometric median as a fallback point robust to outlier segments."""
    return analysis.compute_geometric_medians(Dataset(spark, data_dir).sides)


def segment_range_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find street sides with overlapping house number ranges, which cause tied matches."""
    return analysis.find_range_overlaps(Dataset(spark, data_dir).sides)


def segment_range_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps between a street's house number ranges and count the records in each gap."""
    dataset = Dataset(spark, data_dir)
    return analysis.find_range_gaps(
        _load_street_sides(dataset), _load_parsed_addresses(dataset)
    )


def street_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components per street name to detect reused names and disconnected streets."""
    dataset = Dataset(spark, data_dir)
    return analysis.find_street_components(
        dataset.read("street_segments"), dataset.suffixes
    )


def unknown_streets_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent streets per zip that are missing from the reference data."""
    dataset = Dataset(spark, data_dir)
    return analysis.top_unknown_streets(
        dataset.read("addresses"), dataset.parsed, dataset.sides
    )


def street_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster spelling variants of unknown streets so that each street is reported once."""
    dataset = Dataset(spark, data_dir)
    return analysis.cluster_spellings(
        _load_parsed_addresses(dataset), _load_street_sides(dataset)
    )


def approx_similar_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar known streets statewide for each name missing from that state's street data."""
    dataset = Dataset(spark, data_dir)
    return analysis.find_similar_streets(_load_parsed_addresses(dataset), dataset.sides)
