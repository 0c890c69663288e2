"""Three examples of enriching records with a custom lookup function."""

import json
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from curbline.dataset import Dataset
from curbline.operators.enrich import enrich_chunks, enrich_rows, enrich_with_json
from curbline.schemas import DOUBLE, INT, LONG, TEXT, build_schema
from curbline.session import register_module_by_value

register_module_by_value(__name__)

_MAX_ADDRESS_LENGTH = 500


def digit_runs(address: str | None) -> list[dict[str, str]]:
    """Extract each digit sequence, labelled ``zip`` if it has five digits, otherwise ``number``."""
    if address is None:
        raise ValueError("no address")
    if '"' in address:
        raise ValueError('stray " in address')
    return [
        {"zip" if len(digits) == 5 else "number": digits}
        for digits in re.findall("[0-9]+", address)
    ]


def listed_addresses(address: str | None) -> str:
    """Split a semicolon-delimited address list into a JSON array of numbered entries."""
    if len(address or "") > _MAX_ADDRESS_LENGTH:
        raise ValueError('address "too long"')
    parts = filter(None, (part.strip(" ") for part in (address or "").split(";")))
    return json.dumps(
        [{"piece_no": i, "piece": part} for i, part in enumerate(parts, 1)]
    )


def house_numbers(chunk: pd.DataFrame) -> pd.DataFrame:
    """Extract leading house numbers; a range like 12-16 yields two rows whose weights sum to 1."""
    numbers = chunk["address"].str.extract(
        r"\A([0-9]{1,9})(?![0-9])(?:-([0-9]{1,9})(?![0-9]))?"
    )
    weighted = chunk.assign(
        weight=(1 / numbers.count(axis="columns")).where(numbers[0].notna())
    )
    first, second = (
        weighted.assign(number=numbers[col].astype("Int64")) for col in numbers
    )
    return pd.concat([first, second.dropna(subset="number")])


def enrich_list_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich addresses with a list-returning function, capturing exceptions as error rows."""
    addresses_df = Dataset(spark, data_dir).read("addresses")
    return enrich_rows(
        addresses_df, digit_runs, ["zip", "number"], keep_unmatched=False
    )


def enrich_json_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich addresses with a JSON-returning function, exploding its output into typed rows."""
    addresses_df = Dataset(spark, data_dir).read("addresses").select("id", "address")
    return enrich_with_json(
        addresses_df, listed_addresses, build_schema(piece_no=INT, piece=TEXT)
    )


def enrich_chunk_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich addresses in chunks with a row-expanding pandas function and an explicit schema."""
    addresses_df = Dataset(spark, data_dir).read("addresses").select("id", "address")
    output_schema = build_schema(addresses_df.schema, number=LONG, weight=DOUBLE)
    return enrich_chunks(addresses_df, house_numbers, output_schema)
