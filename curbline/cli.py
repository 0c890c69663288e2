"""The command line: geocode CSV files, look up one address, or store the street index."""

import argparse
import json
import shlex
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from curbline.dataset import Dataset
from curbline.geocoder.external import GeocoderProgram, geocode_with_program
from curbline.geocoder.geocode import DEFAULT_MIN_SCORE, validate_min_score, geocode
from curbline.geocoder.index import StreetIndex
from curbline.jobs.csv_batch import FILES, REJECTED, geocode_batch
from curbline.schemas import ADDRESS_FILES, MATCH_OR_ERROR
from curbline.session import build_session, repartition_small_scan
from curbline.sources.deliveries import DELIVERY_COLUMNS, Intake, take_in_table
from curbline.sources.delivery_files import take_in_files
from curbline.sources.hadoop import FileStore
from curbline.sources.publishing import check_single_csv


def _min_score(text: str) -> float:
    try:
        validate_min_score(float(text))
    except ValueError as exc:
        raise argparse.ArgumentTypeError(exc) from exc
    return float(text)


def _geocode(df: DataFrame, options: argparse.Namespace, **kwargs) -> DataFrame:
    if options.program:
        return geocode_with_program(df, GeocoderProgram(options.program), **kwargs)
    if options.index:
        return geocode(df, StreetIndex.load(df.sparkSession, options.index), **kwargs)
    return geocode(df, Dataset(df.sparkSession, options.streets).index, **kwargs)


def _ingest(spark: SparkSession, options: argparse.Namespace) -> Intake:
    if not options.packed:
        return take_in_files(
            spark, options.input, None if options.own_columns else options.columns
        )
    if options.own_columns:
        raise ValueError("--own-columns is for files on disk, not for a --packed table")
    files = repartition_small_scan(
        spark.read.schema(ADDRESS_FILES).parquet(options.input)
    )
    return take_in_table(files, options.columns)


def _check_paths(spark: SparkSession, output: str, *inputs: str | None) -> None:
    for path in filter(None, inputs):
        if not FileStore(spark, path).exists(path):
            raise ValueError(f"There is no input at {path}")
        if FileStore(spark, path).lies_within(FileStore(spark, output)):
            raise ValueError(f"Replacing {output} would destroy the input {path}")


def _geocode_files(spark: SparkSession, options: argparse.Namespace) -> None:
    def geocode_records(records: DataFrame) -> DataFrame:
        geocoded = _geocode(records, options, min_score=options.min_score)
        return geocoded if options.program else geocoded.drop("error")

    output = options.output.rstrip("/")
    for suffix in (".csv" if options.single_file else "", FILES, REJECTED):
        _check_paths(
            spark, output + suffix, options.input, options.index or options.streets
        )
    if options.single_file:
        check_single_csv(FileStore(spark, output), output)
    if n_rejected := geocode_batch(
        _ingest(spark, options), geocode_records, output, options.single_file
    ):
        print(
            f"Lines and records set aside in {output}{REJECTED}: {n_rejected}",
            file=sys.stderr,
        )


def _geocode_address(spark: SparkSession, options: argparse.Namespace) -> None:
    address_df = spark.range(1).select(lit(options.address).alias("address"))
    matches = _geocode(address_df, options, keep_unmatched=False).select(
        MATCH_OR_ERROR.names
    )
    print(json.dumps([match.asDict() for match in matches.collect()]))


def _save_index(spark: SparkSession, options: argparse.Namespace) -> None:
    Dataset(spark, options.streets).index.save(options.output)


def _parser() -> argparse.ArgumentParser:
    streets_help = "folder with street_segments.parquet and street_suffixes.parquet"
    common = argparse.ArgumentParser(add_help=False)
    geocoder_group = common.add_mutually_exclusive_group(required=True)
    geocoder_group.add_argument("--streets", help=streets_help)
    geocoder_group.add_argument("--index", help="folder written by the index command")
    geocoder_group.add_argument(
        "--program",
        type=shlex.split,
        help="command on every node that prints an address's matches",
    )

    parser = argparse.ArgumentParser(prog="curbline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    batch = subparsers.add_parser("geocode", parents=[common], help="geocode CSV files")
    batch.add_argument("input", help="a CSV file with a header, or a folder of them")
    batch.add_argument(
        "output", help="folder to replace; refused input goes to OUTPUT.rejected"
    )
    batch.add_argument(
        "min_score",
        nargs="?",
        type=_min_score,
        default=DEFAULT_MIN_SCORE,
        help="lowest score to accept, from 0 to 1 (default: %(default)s)",
    )
    schema_group = batch.add_mutually_exclusive_group()
    schema_group.add_argument(
        "--columns",
        type=lambda names: names.split(","),
        default=",".join(DELIVERY_COLUMNS),
        help="the header that every file must have (default: %(default)s)",
    )
    schema_group.add_argument(
        "--own-columns",
        action="store_true",
        help="take any header that has an address column",
    )
    batch.add_argument(
        "--packed", action="store_true", help="INPUT is a table of delivered files"
    )
    batch.add_argument(
        "--single-file", action="store_true", help="write OUTPUT.csv, not a folder"
    )
    batch.set_defaults(run=_geocode_files)

    lookup = subparsers.add_parser(
        "lookup", parents=[common], help="print one address's matches"
    )
    lookup.add_argument("address")
    lookup.set_defaults(run=_geocode_address)

    index = subparsers.add_parser(
        "index", help="build the street index once, for many runs"
    )
    index.add_argument("streets", help=streets_help)
    index.add_argument("output", help="folder for the index")
    index.set_defaults(run=_save_index)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command. Exit before writing any output if the arguments or input are invalid."""
    parser = _parser()
    options = parser.parse_args(argv)
    try:
        options.run(spark or build_session(), options)
    except (ValueError, FileExistsError) as exc:
        parser.error(str(exc))
