"""Joining whole numbers to the intervals that hold them, as an equi-join.

Joining on the key alone would compare every number of a long road with every one of its
ranges. Instead the number line is cut into cells, and the cell becomes part of the key. Cells
come in levels, each sixteen times as wide as the one below. An interval is filed at the lowest
level at which it covers only a few cells, so even a range of billions stays a handful of rows,
and a number looks into its one cell at each level that its key uses: nearly always just one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    length,
    lit,
    sequence,
    shiftright,
)

from curbline.operators.lookup import Lookup
from curbline.operators.skew import salted_join

CELL_COLUMNS = ("level", "cell")
_FINEST_CELL_BITS = 8
_BITS_PER_HEX_DIGIT = 4


def cell_index(number: Column, level: Column) -> Column:
    """The cell that a number lies in at the given level."""
    return call_function(
        "shiftright", number, level * _BITS_PER_HEX_DIGIT + _FINEST_CELL_BITS
    )


def interval_level(low: Column, high: Column) -> Column:
    """The level at which the interval covers at most seventeen cells."""
    finest_cells = shiftright(high, _FINEST_CELL_BITS) - shiftright(
        low, _FINEST_CELL_BITS
    )
    return length(F.hex(finest_cells)) - 1


def explode_interval_cells(
    intervals: DataFrame, low: Column, high: Column
) -> DataFrame:
    """One row per interval and cell that it touches, named by the ``CELL`` columns."""
    level = col("level")
    cells = sequence(cell_index(low, level), cell_index(high, level))
    leveled = intervals.withColumn("level", interval_level(low, high))
    return leveled.withColumn("cell", explode(cells))


def interval_join(
    rows: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    number: Column,
    bounds: tuple[Column, Column],
) -> DataFrame:
    """Each row paired with every interval of equal keys that holds its number, ends included.

    Both inputs are read more than once, so they should be cheap to read.
    """
    levels = intervals.select(*keys, interval_level(*bounds).alias("level"))
    upper_levels = Lookup.of(levels.where(col("level") > 0).distinct())
    probes = rows.withColumn("level", lit(0))
    if upper_levels.n_rows:
        probes = probes.unionByName(upper_levels.joined_to(rows, keys))
    cell = [*keys, *CELL_COLUMNS]
    placed = probes.withColumn("cell", cell_index(number, col("level"))).dropna(
        subset=cell
    )
    # Size estimates don't see the rows multiply, so the hint rules out a broadcast.
    near = salted_join(
        placed, explode_interval_cells(intervals, *bounds).hint("merge"), cell
    )
    return near.where(number.between(*bounds)).drop(*CELL_COLUMNS)
