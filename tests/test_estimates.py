"""Test the approximate reports against exact counts."""

from collections import Counter, defaultdict

import pytest

from curbline.plans.addresses import (
    approx_distinct_addresses,
    approx_frequent_addresses,
)
from curbline.plans.common_sql import clean
from curbline.plans.replies import approx_score_quantiles
from curbline.plans.replies_sql import REPLY_EXPAND
from tests.compare import run_sql


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def records(data_dir):
    query = f"SELECT id, site, {clean('address')} AS clean FROM addresses"
    return run_sql(query, data_dir).to_pylist()


def test_distinct_counts_are_within_five_percent(spark, data_dir, records):
    groups = defaultdict(list, {(True, None): records})
    for record in records:
        groups[False, record["site"]].append(record)
    estimates = approx_distinct_addresses(spark, data_dir).collect()
    assert Counter((row.is_total, row.site) for row in estimates) == Counter(
        groups.keys()
    )
    for row in estimates:
        group = groups[row.is_total, row.site]
        exact_counts = [
            len({record[column] for record in group} - {None})
            for column in ("clean", "id")
        ]
        assert row.n_rows == len(group)
        assert [row.approx_addresses, row.approx_ids] == pytest.approx(
            exact_counts, rel=0.05, abs=2
        )


def test_frequent_addresses_are_all_reported(spark, data_dir, records):
    exact_counts = Counter(record["clean"] for record in records if record["clean"])
    total = exact_counts.total()
    estimates = approx_frequent_addresses(spark, data_dir).collect()
    frequent_addresses = {
        text for text, n_rows in exact_counts.items() if n_rows >= total / 1000
    }
    assert frequent_addresses <= {row.clean for row in estimates}
    for text, approx_rows, n_total in estimates:
        assert n_total == total
        assert (
            abs(approx_rows - exact_counts[text]) <= total / 2000 <= exact_counts[text]
        )


def test_score_quantile_rank_error_is_within_one_percent(spark, data_dir):
    scores = defaultdict(list)
    for match in run_sql(REPLY_EXPAND, data_dir).to_pylist():
        if match["score"] is not None:
            scores[match["precision"]].append(match["score"])
    summaries = approx_score_quantiles(spark, data_dir).collect()
    assert Counter(row.precision for row in summaries) == Counter(scores.keys())
    for precision, n_scores, *quantiles in summaries:
        ranked = list(enumerate(sorted(scores[precision]), 1))
        assert n_scores == len(ranked)
        for probability, quantile in zip((0.1, 0.5, 0.9), quantiles):
            rank_errors = [
                abs(rank - probability * n_scores)
                for rank, score in ranked
                if score == quantile
            ]
            assert min(rank_errors) <= 0.01 * n_scores + 1
