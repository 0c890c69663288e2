"""Estimate coordinates for out-of-range house numbers using per-street linear regression."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    regr_slope,
    struct,
)

from curbline.geocoder.candidates import find_unmatched_in_zip
from curbline.geocoder.parse import house_number
from curbline.operators.skew import salted_join

_AXES = ("lat", "lon")


def fit_street_regressions(sides: DataFrame) -> DataFrame:
    """Fit least-squares regressions of latitude and longitude on house number per zip and street.

    Each side contributes both endpoints. A fit is represented by its slope and mean point.
    """
    endpoints = [
        struct(
            col(f"{end}_num").alias("house"),
            *[col(f"{axis}_{end}").alias(axis) for axis in _AXES],
        )
        for end in ("from", "to")
    ]
    slopes = [
        coalesce(regr_slope(axis, "house"), lit(0.0)).alias(f"{axis}_slope")
        for axis in _AXES
    ]
    return (
        sides.dropna(subset="zip")
        .select("zip", "street", inline(array(endpoints)))
        .groupBy("zip", "street")
        .agg(
            count("*").alias("n_points"),
            F.min("house").alias("first_house"),
            F.max("house").alias("last_house"),
            *[avg(name).alias(f"mean_{name}") for name in ("house", *_AXES)],
            *slopes,
        )
    )


def estimate_missing_positions(
    parsed_addresses: DataFrame, sides: DataFrame
) -> DataFrame:
    """Estimate coordinates for addresses that match on street and zip but not on house number.

    House numbers are clamped to the street's minimum and maximum to avoid extrapolation.
    """
    unmatched = find_unmatched_in_zip(
        parsed_addresses.dropna(subset=["zip", "street", "number"]), sides
    )
    clamped_number = least(greatest(house_number(), "first_house"), "last_house")
    coordinates = [
        (
            col(f"mean_{axis}")
            + col(f"{axis}_slope") * (clamped_number - col("mean_house"))
        ).alias(axis)
        for axis in _AXES
    ]
    return salted_join(
        unmatched, fit_street_regressions(sides), ["street", "zip"]
    ).select("address", clamped_number.alias("used_number"), *coordinates, "n_points")
