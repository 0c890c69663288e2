"""Profiling and data quality jobs for address records before geocoding."""

from pyspark.sql import DataFrame, SparkSession

from curbline.analysis import addresses as analysis
from curbline.analysis.corrections import suggest_suffixes, suggest_zips
from curbline.dataset import Dataset
from curbline.geocoder.parse import parse_addresses


def address_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each address string so that equivalent addresses compare equal."""
    return analysis.count_address_spellings(Dataset(spark, data_dir).read("addresses"))


def address_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each address string into number prefix, number, street, city, state and zip."""
    dataset = Dataset(spark, data_dir)
    addresses = dataset.read("addresses").select("address").dropna().distinct()
    return parse_addresses(addresses, dataset.suffixes)


def address_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate parsed addresses and count the records for each."""
    dataset = Dataset(spark, data_dir)
    return analysis.distinct_addresses(dataset.read("addresses"), dataset.suffixes)


def address_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag missing or inconsistent address fields so that data providers can fix them."""
    dataset = Dataset(spark, data_dir)
    return analysis.flag_quality_issues(dataset.parsed, dataset.sides)


def zip_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a zip for addresses whose street and number match another zip in the same city."""
    dataset = Dataset(spark, data_dir)
    return suggest_zips(dataset.parsed, dataset.sides)


def suffix_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the full street name for addresses missing a suffix, such as 150 Main Easton."""
    dataset = Dataset(spark, data_dir)
    return suggest_suffixes(dataset.parsed, dataset.sides, dataset.suffixes)


def approx_distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct address and id counts per site and overall, for sizing a run."""
    return analysis.estimate_volume(Dataset(spark, data_dir).read("addresses"))


def approx_frequent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses in at least 0.1% of records, typically institutions and placeholders."""
    return analysis.frequent_addresses(Dataset(spark, data_dir).read("addresses"))
