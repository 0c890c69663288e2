"""Explicit schemas for all inputs and the geocoding output.

Schemas are never inferred: ids, ZIP codes and county codes are strings and would lose their
leading zeros if read as numbers.
"""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, inline, lit
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
BYTES = BinaryType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_schema(*bases: Iterable[StructField], **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``columns``."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def text_schema(names: Iterable[str]) -> StructType:
    """Build a schema with one string column per name."""
    return build_schema(**dict.fromkeys(names, TEXT))


ADDRESSES = build_schema(id=TEXT, address=TEXT, site=TEXT, recorded_at=TIMESTAMP)
ADDRESS_FILES = build_schema(file_id=LONG, arrived_at=TIMESTAMP, csv_text=TEXT)
ADDRESS_CHANGES = build_schema(
    change_id=LONG, id=TEXT, op=TEXT, address=TEXT, changed_at=TIMESTAMP
)
STREET_SEGMENTS = build_schema(
    segment_id=LONG,
    street=TEXT,
    city=TEXT,
    state=TEXT,
    zip=TEXT,
    fips_county=TEXT,
    even_from=LONG,
    even_to=LONG,
    odd_from=LONG,
    odd_to=LONG,
    from_node=LONG,
    to_node=LONG,
    lat_from=DOUBLE,
    lon_from=DOUBLE,
    lat_to=DOUBLE,
    lon_to=DOUBLE,
)
SEGMENT_CHANGES = build_schema(
    build_schema(change_id=LONG, op=TEXT, changed_at=TIMESTAMP), STREET_SEGMENTS
)
STREET_SUFFIXES = build_schema(spelling=TEXT, suffix=TEXT)
GEOCODER_REPLIES = build_schema(
    call_id=LONG, address=TEXT, reply=TEXT, called_at=TIMESTAMP
)
MATCH_REVIEWS = build_schema(
    review_id=LONG, call_id=LONG, match_no=INT, accepted=BOOLEAN, holdout=BOOLEAN
)
TAGGED_ADDRESSES = build_schema(
    sample_id=LONG, address=TEXT, word_tags=ArrayType(TEXT), holdout=BOOLEAN
)

# The eleven columns that describe a match, in the order every job writes them.
MATCH = build_schema(
    street=TEXT,
    zip=TEXT,
    city=TEXT,
    state=TEXT,
    lat=DOUBLE,
    lon=DOUBLE,
    fips_county=TEXT,
    score=DOUBLE,
    prenum=TEXT,
    number=TEXT,
    precision=TEXT,
)
MATCH_COLUMNS = tuple(MATCH.names)
MATCH_OR_ERROR = build_schema(MATCH, error=TEXT)
MATCH_WITH_STATUS = build_schema(MATCH, match_status=TEXT)
# The subset of match columns that describe location and match quality.
LOCATION_COLUMNS = ("lat", "lon", "fips_county", "score", "precision")
LOCATION = build_schema(MATCH[name] for name in LOCATION_COLUMNS)
GEOCODE_SCHEMA = build_schema(build_schema(id=TEXT, address=TEXT), MATCH)


def require_columns(df: DataFrame, *names: str) -> None:
    """Raise ``ValueError`` if any of the named columns is missing."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in names if name.lower() not in present]
    if missing:
        raise ValueError(f"The input lacks the columns: {', '.join(missing)}")


def forbid_columns(df: DataFrame, *names: str) -> None:
    """Raise ``ValueError`` if any input column conflicts with the named output columns."""
    reserved = {name.lower() for name in names}
    conflicts = [name for name in df.columns if name.lower() in reserved]
    if conflicts:
        raise ValueError(
            f"Input columns are named like result columns: {', '.join(conflicts)}"
        )


def quote_identifier(name: str) -> str:
    """Quote a column name so that dots and backticks are treated literally."""
    return "`{}`".format(name.replace("`", "``"))


def own_columns(df: DataFrame) -> list[str]:
    """Return the DataFrame's quoted column names, for reselecting them after a join."""
    return [quote_identifier(name) for name in df.columns]


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match the names, order and types of ``schema``."""
    require_columns(df, *schema.names)
    return df.select(
        [col(quote_identifier(field.name)).cast(field.dataType) for field in schema]
    )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(null_columns).limit(0)


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a query plan literal, so reading it needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows_json = json.dumps([dict(zip(schema.names, row, strict=True)) for row in rows])
    parsed = from_json(lit(rows_json), ArrayType(schema), {"mode": "FAILFAST"})
    return spark.range(1, numPartitions=1).select(inline(parsed))
