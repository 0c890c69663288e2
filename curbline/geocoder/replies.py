"""Parsing of an external geocoder's call log, and geocoding from its stored replies.

The log has one row per call with ``call_id``, ``address``, ``reply`` and ``called_at``, and may
contain duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    coalesce,
    col,
    explode,
    explode_outer,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from curbline.functions.json_text import parse_json_objects, extract_typed_fields
from curbline.functions.text import clean_text, is_blank
from curbline.geocoder.geocode import (
    DEFAULT_MIN_SCORE,
    validate_input,
    validate_min_score,
)
from curbline.operators.enrich import expand_matches, widen_matches
from curbline.operators.lookup import Lookup
from curbline.operators.skew import latest_per_key
from curbline.schemas import LOCATION, LOCATION_COLUMNS, MATCH_OR_ERROR, text_schema
from curbline.workspace import materialize

CALL_ORDER = ("called_at", "call_id")


def is_answered() -> Column:
    """Check whether a call's ``outcome`` is a successful reply, including an empty one."""
    return col("outcome").isin("matched", "no_match")


def with_outcome(calls: DataFrame) -> DataFrame:
    """Add each reply's parsed ``objects``, its first ``error`` and its ``outcome``.

    The outcome is ``unreadable``, ``no_match``, ``error`` or ``matched``.
    """
    errors = array_compact(transform("objects", lambda item: item["error"]))
    outcome = (
        when(isnull("objects"), "unreadable")
        .when(size("objects") == 0, "no_match")
        .when(isnotnull("error"), "error")
        .otherwise("matched")
    )
    # The generator blocks predicate pushdown, which would parse the reply again for later filters.
    return (
        calls.withColumn("objects", explode(array(parse_json_objects("reply"))))
        .withColumn("error", get(errors, 0))
        .withColumn("outcome", outcome)
    )


def parse_replies(call_log: DataFrame) -> DataFrame:
    """Deduplicate the call log and add the columns from ``with_outcome``."""
    return with_outcome(
        call_log.select("call_id", "address", "reply", "called_at").distinct()
    )


def explode_replies(calls: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode parsed calls into one typed row per reply object, with a 1-based ``match_no``.

    A call with no objects yields one row with null fields and ``match_no`` 0.
    ``passthrough_cols`` names additional columns of ``calls`` to include.
    """
    exploded = calls.select("*", posexplode_outer("objects").alias("_place", "_item"))
    return exploded.select(
        "call_id",
        coalesce(col("_place") + 1, lit(0)).alias("match_no"),
        "address",
        *extract_typed_fields(col("_item"), MATCH_OR_ERROR),
        *passthrough_cols,
    )


def _locations() -> Column:
    """Convert a parsed call's objects to structs of ``match_no`` and the location columns."""
    return transform(
        "objects",
        lambda item, pos: struct(
            (pos + 1).alias("match_no"), *extract_typed_fields(item, LOCATION)
        ),
    )


def top_location() -> Column:
    """Return a parsed call's highest-scoring match with coordinates. Ties go to the first listed."""
    with_coords = F.filter(
        _locations(), lambda m: m["lat"].isNotNull() & m["lon"].isNotNull()
    )
    ranked = transform(
        with_coords, lambda m: struct(m["score"], -m["match_no"], m.alias("match"))
    )
    return array_max(ranked)["match"]


def apply_min_score(
    calls: DataFrame, min_score: float = DEFAULT_MIN_SCORE
) -> DataFrame:
    """Return each parsed call's matches that score at least ``min_score``. A call with none
    yields one row with ``match_no`` 0 and the reason in ``match_status``."""
    validate_min_score(min_score)
    has_matches = col("outcome") == "matched"
    accepted_matches = when(
        has_matches, F.filter(_locations(), lambda m: m["score"] >= min_score)
    )
    all_below_threshold = has_matches & isnull("match")
    return calls.withColumn("match", explode_outer(accepted_matches)).select(
        "call_id",
        coalesce("match.match_no", lit(0)).alias("match_no"),
        "address",
        when(all_below_threshold, "below_threshold")
        .otherwise(col("outcome"))
        .alias("match_status"),
        *[f"match.{name}" for name in ("lat", "lon", "score", "precision")],
    )


def get_usable_calls(call_log: DataFrame) -> DataFrame:
    """Return successful parsed calls for non-blank addresses, with the normalized text as ``clean``."""
    successful_calls = with_outcome(call_log.where(~is_blank("address"))).where(
        is_answered()
    )
    return successful_calls.withColumn("clean", clean_text("address"))


def geocode_from_replies(df: DataFrame, call_log: DataFrame) -> DataFrame:
    """Join each input row to every object in the latest reply for its exact ``address``.

    The twelve result columns remain strings. An error object yields a row with only ``error`` set.
    Addresses with no call, or with an empty or malformed reply, are dropped.
    """
    validate_input(df)
    latest = latest_per_key(
        call_log.select("address", "reply", *CALL_ORDER), ["address"], CALL_ORDER
    )
    parsed_replies = latest.select(
        "address", parse_json_objects("reply").alias("_match")
    )
    string_schema = text_schema(MATCH_OR_ERROR.names)
    matches = widen_matches(
        expand_matches(parsed_replies, "_match", False), "_match", string_schema
    )
    return Lookup.of(matches).joined_to(df, ["address"])


def fall_back_to_replies(
    addresses: DataFrame,
    matches: DataFrame,
    call_log: DataFrame,
    min_score: float = DEFAULT_MIN_SCORE,
) -> DataFrame:
    """Geocode each distinct ``address`` from its single street match, falling back to the latest
    usable reply for its normalized text. Either must meet ``min_score``; ``origin`` names the source.
    """
    validate_min_score(min_score)
    street_matches = matches.where(col("score") >= min_score).select(
        "address", struct(*LOCATION_COLUMNS).alias("own")
    )
    external_matches = get_usable_calls(call_log).select(
        "clean", *CALL_ORDER, top_location().alias("outside")
    )
    latest = latest_per_key(external_matches, ["clean"], CALL_ORDER)
    external_lookup = Lookup.of(
        latest.where(col("outside.score") >= min_score).drop(*CALL_ORDER)
    )
    non_blank = addresses.where(~is_blank("address")).select("address")
    joined = materialize(non_blank.join(street_matches, "address", "left"))
    # Only addresses without a street match are looked up in the call log.
    unmatched = joined.where(isnull("own")).withColumn("clean", clean_text("address"))
    origin = when(isnotnull("own"), "streets").when(isnotnull("outside"), "outside")
    return (
        external_lookup.joined_to(unmatched, ["clean"], "left")
        .unionByName(joined.where(isnotnull("own")), allowMissingColumns=True)
        .withColumn("chosen", coalesce("own", col("outside").dropFields("match_no")))
        .select("address", origin.otherwise("none").alias("origin"), "chosen.*")
    )
