"""Test the distributed operators against brute-force references on random and edge-case data."""

from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from curbline.operators import one_edit
from curbline.operators.components import connected_components
from curbline.operators.frequent import frequent_values
from curbline.operators.intervals import interval_join
from curbline.operators.joins import hashed_join
from curbline.operators.lookup import Lookup, broadcast_limit
from curbline.operators.one_edit import one_edit_pairs
from curbline.operators.ordered import OrderedGroups
from curbline.operators.similar import find_similar_names
from curbline.operators.skew import SALT_COLUMN, HotKeys, latest_per_key, salted_join
from curbline.session import shuffle_partition_count
from tests.compare import bag, physical_plan

NAMES_SCHEMA = "scope string, name string"


@pytest.fixture
def skewed(frame, draw):
    """Return a DataFrame with about a third of rows on one key, and one with duplicate/null keys."""
    keys = [draw.choice(["hot", None, str(draw.randrange(20))]) for _ in range(300)]
    values = [("hot", 1), ("hot", 2), (None, 3), *[(str(n), n) for n in range(10, 30)]]
    return frame(enumerate(keys), "n int, key string"), frame(
        values, "key string, value int"
    )


def random_names(draw, n_names, alphabet, max_length):
    return {
        (
            draw.choice("xy"),
            "".join(draw.choices(alphabet, k=draw.randint(0, max_length))),
        )
        for _ in range(n_names)
    }


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, how):
    left_df, right_df = skewed
    result = salted_join(left_df, right_df, ["key"], how)
    assert bag(result) == bag(left_df.join(right_df, "key", how), *result.columns)


def test_salts_are_independent_of_row_order_within_partition(frame, draw):
    hot_keys = HotKeys.from_counts(
        frame([("hot", 10**6)], "key string, n_rows long"), ["key"]
    )
    rows = [("hot", None, 1), ("hot", 1, None), ("hot", 2, 2), ("cold", 1, 1)] * 200

    def add_salt(records):
        return bag(
            hot_keys.spread(frame(records, "key string, a int, b int").coalesce(1))
        )

    assert add_salt(rows) == add_salt(draw.sample(rows, len(rows)))
    assert len({row[-1] for row in add_salt(rows) if row[0] == "hot"}) == 20


def test_hot_keys_are_detected_by_relative_frequency(spark):
    n_rows = when(col("id") == 0, 10**11).otherwise(10**7).alias("n_rows")
    counts = spark.range(20_000).select("id", n_rows)
    replicas = (
        HotKeys.from_counts(counts, ["id"]).repeat(counts).where(col(SALT_COLUMN) > 0)
    )
    assert bag(replicas, "id") == {(0,): 4 * shuffle_partition_count(spark) // 3}


def test_hashed_join_handles_hash_collisions(frame):
    # Spark's hash functions skip nulls, so these two keys collide.
    df = frame([(["a", None], 1), ([None, "a"], 2)], "key array<string>, n int")
    joined = hashed_join(df, df.toDF("key", "other"), ["key"])
    assert bag(joined, "n", "other") == Counter([(1, 1), (2, 2)])


def test_hashed_join_handles_mixed_numeric_key_types(frame):
    int_df = frame([(1,), (2,)], "key int")
    long_df = frame([(1,), (2**40,)], "key long")
    assert bag(hashed_join(int_df, long_df, ["key"])) == {(1,): 1}
    assert bag(hashed_join(long_df, int_df, ["key"])) == {(1,): 1}


@pytest.mark.parametrize(
    ("threshold", "fits"), [("10MB", True), ("20b", False), ("-1", False)]
)
def test_lookup_is_broadcast_only_within_threshold(skewed, configure, threshold, fits):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    df, lookup_df = skewed
    lookup = Lookup.of(lookup_df)
    joined = lookup.joined_to(df, ["key"], "left")
    filtered = lookup.prefilter(df, ["key"])
    assert ["Broadcast" in physical_plan(result) for result in (joined, filtered)] == [
        fits,
        fits,
    ]
    assert bag(joined) == bag(df.join(lookup_df, "key", "left"), "n", "key", "value")
    lookup_keys = {key for key, _ in bag(lookup_df)}
    assert bag(filtered) == Counter(
        row for row in bag(df) if row[1] in lookup_keys or not fits
    )


def test_broadcast_limit_parses_size_units(spark, configure):
    limits = set()
    for threshold in ("2m", "2MB", "2048k", "2097152b", "2097152"):
        configure("spark.sql.autoBroadcastJoinThreshold", threshold)
        limits.add(broadcast_limit(spark))
    assert len(limits) == 1


def test_latest_per_key_ranks_null_lowest(frame):
    rows = [
        ("a", None, 9, "x"),
        ("a", 1, 1, "y"),
        ("a", 1, 2, None),
        (None, None, None, "z"),
    ]
    changes = frame(rows, "key string, at int, no int, value string")
    assert bag(latest_per_key(changes, ["key"], ["at", "no"])) == Counter(rows[2:])


def test_interval_join_finds_all_containing_intervals_of_any_width(frame, draw):
    starts = [draw.randint(-3000, 3000) for _ in range(150)]
    intervals = [
        (draw.choice("ab"), low, low + int(10 ** draw.uniform(-1, 7))) for low in starts
    ]
    points = [
        (key, end + step)
        for key, *ends in intervals
        for end in ends
        for step in (-1, 0, 1)
    ]
    intervals += [("a", -(2**63), 2**63 - 1), (None, 0, 9)]
    joined = interval_join(
        frame([*points, (None, 5), ("a", None)], "key string, n long"),
        frame(intervals, "key string, low long, high long"),
        ["key"],
        col("n"),
        (col("low"), col("high")),
    )
    assert bag(joined, "key", "n", "low", "high") == Counter(
        (key, n, low, high)
        for (key, n), (interval_key, low, high) in product(points, intervals)
        if key == interval_key and low <= n <= high
    )


def is_one_edit(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(left, right)) == 1
    return any(
        longer[:pos] + longer[pos + 1 :] == shorter for pos in range(len(longer))
    )


def test_finds_each_one_edit_pair_exactly_once(frame, draw):
    long_name = "".join(draw.choices("AB ", k=129))
    left = random_names(draw, 300, "AB ", 8) | {("x", long_name), ("x", long_name[1:])}
    right = random_names(draw, 300, "AB ", 8) | {
        ("x", long_name[:pos] + inserted + long_name[pos + n_removed :])
        for pos in (0, 4, 5, 64, 128, 129)
        for inserted, n_removed in (("Z", 0), ("Z", 1), ("", 1), ("ZZ", 1))
    }
    pairs = one_edit_pairs(
        frame(left, NAMES_SCHEMA), frame(right, NAMES_SCHEMA), "scope", "name"
    )
    assert bag(pairs) == Counter(
        (scope, name, other)
        for (scope, name), (other_scope, other) in product(left, right)
        if scope == other_scope and is_one_edit(name, other)
    )


@pytest.mark.parametrize("bar", [0.3, 0.6, 1.0])
def test_finds_each_similar_name_pair_exactly_once(frame, draw, bar):
    def trigram_jaccard(*texts):
        a, b = ({text[n : n + 3] for n in range(len(text) - 2)} for text in texts)
        return len(a & b) / max(len(a | b), 1)

    left, right = (random_names(draw, 300, "AAB ", 14) for _ in range(2))
    pairs = find_similar_names(
        frame(left, NAMES_SCHEMA), frame(right, NAMES_SCHEMA), "scope", "name", bar
    )
    assert bag(pairs) == Counter(
        (scope, name, other, trigram_jaccard(name, other))
        for (scope, name), (other_scope, other) in product(left, right)
        if scope == other_scope and trigram_jaccard(name, other) >= bar
    )


@pytest.mark.usefixtures("as_if_large")
def test_similarity_join_salts_hot_trigrams(frame):
    names = [("XA", "A" * length) for length in range(3, 23)]
    pairs = find_similar_names(
        frame(names, NAMES_SCHEMA), frame(names, NAMES_SCHEMA), "scope", "name", 0.5
    )
    assert SALT_COLUMN in physical_plan(pairs)
    assert bag(pairs) == Counter(
        (*row, other, 1.0) for row, (_, other) in product(names, names)
    )


@pytest.mark.usefixtures("as_if_large")
def test_connected_components_of_chains_stars_and_random_graphs(frame, draw):
    chain = draw.sample(range(10**6), 1500)
    edges = [("chain", a, b) for a, b in zip(chain, chain[1:])]
    edges += [("star", leaf, 2**62 + 1) for leaf in range(500)]
    edges += [
        ("random", draw.randrange(400), draw.randrange(400)) for _ in range(220)
    ] * 2
    component_by_node = {}
    for scope, *nodes in edges:
        merged = set().union(
            *[component_by_node.get((scope, n), {(scope, n)}) for n in nodes]
        )
        component_by_node |= dict.fromkeys(merged, merged)

    actual = defaultdict(list)
    for row in connected_components(
        frame(edges, "scope string, a long, b long")
    ).collect():
        actual[row.scope, row.component].append((row.scope, row.node))
    expected = {id(component): component for component in component_by_node.values()}
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, expected.values())
    )


@pytest.mark.usefixtures("as_if_large")
def test_ordered_groups_match_window_functions_and_split_large_groups(frame, draw):
    keys = [draw.choice(["hot", str(draw.randrange(30))]) for _ in range(400)]
    rows = [
        (key, pos, draw.choice([None, draw.randrange(1000)]))
        for pos, key in enumerate(keys)
    ]
    df = frame(rows, "key string, at int, value long")
    value = col("value")
    groups = OrderedGroups.of(df, ["key"], "at")
    result = groups.max_before("high", value).min_after("low", value)

    window = Window.partitionBy("key").orderBy("at")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    window_cols = [F.max(value).over(preceding), F.min(value).over(following)]
    assert bag(result.rows, *df.columns, "high", "low") == bag(
        df.select("*", *window_cols)
    )
    assert len(bag(groups.sliced.where("key = 'hot'").select(spark_partition_id()))) > 2


def test_frequent_values_stay_within_error_bound(frame, draw, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    values = [str(int(draw.paretovariate(0.4))) for _ in range(10_000)]
    df = frame([(value,) for value in values + [None] * 2000], "value string")
    estimates = frequent_values(df, "value", min_share=0.01, error=0.005).collect()
    exact = Counter(values)
    assert {row.value for row in estimates} >= {
        value for value, n in exact.items() if n >= 100
    }
    for value, approx_rows, n_total in estimates:
        assert n_total == 10_000
        assert 50 <= approx_rows <= exact[value] <= approx_rows + 50


@pytest.mark.parametrize("most_compared", [0, 20, 1000])
def test_signatures_are_used_only_for_large_scopes(
    frame, draw, monkeypatch, most_compared
):
    monkeypatch.setattr(one_edit, "MOST_COMPARED", most_compared, raising=False)
    long_name = "".join(draw.choices("AB ", k=129))
    names = random_names(draw, 300, "AB ", 8) | {
        ("few", name) for name in ("", "A", "B", "AB")
    }
    names |= {
        ("x", long_name[:pos] + inserted + long_name[pos + n_removed :])
        for pos in (0, 4, 5, 64, 128, 129)
        for inserted, n_removed in (("Z", 0), ("Z", 1), ("", 1), ("ZZ", 1))
    }
    pairs = one_edit_pairs(
        frame(names, NAMES_SCHEMA), frame(names, NAMES_SCHEMA), "scope", "name"
    )
    assert ("signature" in physical_plan(pairs)) == (most_compared < 1000)
    assert bag(pairs) == Counter(
        (scope, name, other)
        for (scope, name), (other_scope, other) in product(names, names)
        if scope == other_scope and is_one_edit(name, other)
    )


def test_prefilter_drops_rows_when_keys_exceed_broadcast_threshold(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "2k")
    lookup = Lookup.of(spark.range(0, 10_000, 10))
    candidates = bag(lookup.prefilter(spark.range(10_000), ["id"]))
    assert bag(lookup.table) <= candidates
    assert candidates.total() < 2 * lookup.n_rows


@pytest.mark.parametrize(
    ("threshold", "most_kept"), [("10MB", 1000), ("2k", 2000), ("-1", 10_000)]
)
def test_splitting_by_lookup_preserves_all_rows(spark, configure, threshold, most_kept):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    df = spark.range(10_000)
    lookup = Lookup.of(spark.range(0, 10_000, 10))
    candidates, unmatched = map(bag, lookup.divide(df, ["id"]))
    assert candidates + unmatched == bag(df)
    assert bag(lookup.table) <= candidates
    assert candidates.total() <= most_kept
