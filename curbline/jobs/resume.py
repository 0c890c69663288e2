"""Split a long geocoding run into work units so that it can be stopped and resumed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    regexp_substr,
    upper,
    xxhash64,
)

from curbline.geocoder.geocode import validate_input, geocode
from curbline.geocoder.index import StreetIndex
from curbline.schemas import INT, MATCH_WITH_STATUS, build_schema
from curbline.sources.hadoop import FileStore
from curbline.sources.parts import MultipartTable, is_complete, write_marked

_WORK_UNIT_COLUMN = "_unit"


def _street_prefix() -> Column:
    """Return the first three consecutive letters (usually the street prefix), else the full address."""
    return coalesce(upper(regexp_substr("address", lit(r"\p{Alpha}{3}"))), "address")


class ResumableRun:
    """Geocodes its input to ``path`` one work unit at a time, skipping completed units.

    The first run snapshots the input partitioned by unit, so each unit reads only its own
    partition and resumed runs see the same rows even if the source has changed. Identical addresses
    share a unit, so they are still matched only once. Most addresses on a street also share a unit,
    so each unit needs only a subset of the street data.
    """

    def __init__(self, df: DataFrame, path: str, n_units: int):
        validate_input(df)
        if n_units < 1:
            raise ValueError(f"A run needs at least one unit, not {n_units}")
        self._rows = df
        self._n_units = n_units
        self._input = f"{path}/input"
        self._files = FileStore(df.sparkSession, path)
        output_schema = build_schema(df.schema, MATCH_WITH_STATUS)
        self._output = MultipartTable(df.sparkSession, f"{path}/output", output_schema)

    def _divide_input(self) -> None:
        if not is_complete(self._files, self._input):
            unit = pmod(xxhash64(_street_prefix()), lit(self._n_units))
            write_marked(
                self._rows.withColumn(_WORK_UNIT_COLUMN, unit),
                self._input,
                _WORK_UNIT_COLUMN,
            )

    def pending(self) -> list[int]:
        """Return the ids of non-empty work units that have not completed."""
        self._divide_input()
        units = self._files.partition_numbers(self._input, _WORK_UNIT_COLUMN)
        return [unit for unit in units if not self._output.has(unit)]

    def run(self, index: StreetIndex, max_units: int | None = None) -> list[int]:
        """Process pending units, up to ``max_units`` if given, and return the processed ids."""
        units = self.pending()[:max_units]
        reader = self._rows.sparkSession.read.schema(
            build_schema(self._rows.schema, **{_WORK_UNIT_COLUMN: INT})
        )
        for unit in units:
            unit_input = (
                reader.parquet(self._input)
                .where(col(_WORK_UNIT_COLUMN) == unit)
                .drop(_WORK_UNIT_COLUMN)
            )
            self._output.write(unit, geocode(unit_input, index))
        return units

    def result(self) -> DataFrame:
        """Return the output of all completed units."""
        return self._output.read()
