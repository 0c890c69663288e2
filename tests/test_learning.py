"""Test the models against holdout labels and closed-form solutions."""

from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import lit

from curbline import Dataset
from curbline.learning.acceptance import AcceptanceModel, extract_match_features
from curbline.learning.repair import repair_addresses, rewrite_addresses
from curbline.learning.tagger import TAGS, AddressTagger, filter_valid_samples
from curbline.operators.lookup import Lookup
from curbline.plans import models
from curbline.plans.replies_sql import REPLY_EXPAND
from curbline.schemas import TAGGED_ADDRESSES
from tests.compare import assert_same_rows, bag, physical_plan, run_sql


def load_review_labels(data_dir, holdout):
    query = f"""
        SELECT call_id, match_no, score, accepted
        FROM match_reviews JOIN ({REPLY_EXPAND}) USING (call_id, match_no)
        WHERE accepted IS NOT NULL AND holdout = {holdout}"""
    return run_sql(query, data_dir).to_pylist()


def area_under_curve(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2


def test_acceptance_model_beats_raw_score_on_holdout_auc(spark, medium_dir):
    # Estimating a lookup table's size must leave the session usable by MLlib.
    Lookup.of(spark.range(3))
    predictions = models.learned_match_acceptance(spark, medium_dir).collect()
    assert all(0 <= row.probability <= 1 for row in predictions)
    assert all(row.accept == (row.probability >= 0.5) for row in predictions)
    probabilities = {
        (row.call_id, row.match_no): row.probability for row in predictions
    }
    holdout_rows = [
        (probabilities[key], review["score"] or 0.0, review["accepted"])
        for review in load_review_labels(medium_dir, holdout=True)
        if (key := (review["call_id"], review["match_no"])) in probabilities
    ]
    model_scores, raw_scores, labels = zip(*holdout_rows)
    assert len(labels) >= 200
    assert area_under_curve(model_scores, labels) > max(
        0.85, area_under_curve(raw_scores, labels)
    )


def test_acceptance_model_ignores_holdout_labels_and_round_trips(
    spark, odd_dir, tmp_path
):
    dataset = Dataset(spark, odd_dir)
    features = extract_match_features(dataset.calls)
    holdout_df = dataset.read("match_reviews").withColumn("holdout", lit(True))
    model = AcceptanceModel.train(features, holdout_df)
    model.save(str(tmp_path))
    predictions = AcceptanceModel.load(str(tmp_path)).rate(features)
    assert {row.probability for row in predictions.collect()} == {0.5}


def test_calibration_matches_isotonic_regression(spark, odd_dir):
    reviews = [
        r for r in load_review_labels(odd_dir, holdout=False) if r["score"] is not None
    ]
    totals = Counter(review["score"] for review in reviews)
    accepted = Counter(review["score"] for review in reviews if review["accepted"])
    scores = sorted(totals)
    cum_total, cum_accepted = (
        [0, *accumulate(c[s] for s in scores)] for c in (totals, accepted)
    )

    def acceptance_rate(start, end):
        return (cum_accepted[end] - cum_accepted[start]) / (
            cum_total[end] - cum_total[start]
        )

    def isotonic_fit(i):
        """Apply the max-min formula to the acceptance rates of intervals containing index i."""
        ends = range(i + 1, len(scores) + 1)
        return max(
            min(acceptance_rate(start, end) for end in ends) for start in range(i + 1)
        )

    curve = sorted(
        map(tuple, models.learned_score_calibration(spark, odd_dir).collect())
    )
    assert curve == [
        (score, totals[score], accepted[score], pytest.approx(isotonic_fit(i)))
        for i, score in enumerate(scores)
    ]


def test_tagger_token_accuracy_on_holdout(spark, medium_dir):
    tagged = models.learned_address_tagger(spark, medium_dir).collect()
    tags = {row.address: row.predicted_tags for row in tagged}
    query = "FROM tagged_addresses WHERE holdout AND word_tags IS NOT NULL"
    is_correct = [
        predicted == expected
        for sample in run_sql(query, medium_dir).to_pylist()
        if len(sample["word_tags"]) == len(tags[sample["address"]])
        for predicted, expected in zip(tags[sample["address"]], sample["word_tags"])
    ]
    assert len(is_correct) > 1000
    assert np.mean(is_correct) >= 0.97


def test_tagger_handles_invalid_samples_and_edge_case_text(frame, addresses, tmp_path):
    # Synthetic data: the holdout samples contradict the only valid training example.
    samples = [(0, "7 Elm Rd", ["number", "street", "street"], False)] * 5
    samples += [(1, "7 Elm Rd", ["zip", "zip", "zip"], True)] * 50
    samples += [
        (2, "7 Elm", tags, False)
        for tags in (None, ["zip"], ["zip", None], ["zip", "?"])
    ]
    tagger = AddressTagger.train(
        frame([*samples, (3, "", [], False)], TAGGED_ADDRESSES)
    )
    n_words = {"7 Elm Rd": 3, " 7\tElm\r\nRd ": 3, "": 0, " ": 0}
    n_words |= {"東\u00a0京 ,": 2, "a " * 5000: 5000}
    df = addresses(*n_words, *n_words, None)
    tagged = {row.address: row for row in tagger.tag(df).collect()}

    assert {text: row.n_words for text, row in tagged.items()} == n_words
    assert all(len(row.predicted_tags) == row.n_words for row in tagged.values())
    assert all(set(row.predicted_tags) <= set(TAGS) for row in tagged.values())
    for text in ("7 Elm Rd", " 7\tElm\r\nRd "):
        assert tagged[text].predicted_tags == ["number", "street", "street"]
    assert tagger.tag(addresses("")).first().predicted_tags == []
    tagger.save(str(tmp_path))
    assert_same_rows(AddressTagger.load(str(tmp_path)).tag(df), tagger.tag(df))


def test_repairs_addresses_with_units_notes_and_malformed_zips(frame, addresses, index):
    # Synthetic data: variants of one address, plus a PO box that gets parsed as part of the city.
    base_tags = "number street street city state"
    tags = {
        "150 Main St Apt 4 Easton OH": "number street street unit unit city state",
        "c/o Lodge 150 Main St Easton OH 04501 (rear)": f"other other {base_tags} zip other",
        "150B Main St Easton OH 4501": f"{base_tags} zip",
        "150 Main St Easton OH 045011234": f"{base_tags} zip",
        "Box 9 Easton OH": "other other city state",
        "150 Main St Easton OH 04501-1234": f"{base_tags} zip",
    }
    samples = [(n, text, tags[text].split(), False) for n, text in enumerate(tags)]
    tagger = AddressTagger.train(frame(samples, TAGGED_ADDRESSES))
    repairs = repair_addresses(addresses(*tags, "", None), tagger, index)

    full_address = "150 MAIN ST EASTON OH 04501"
    expected = [
        ("150 MAIN ST EASTON OH", 0.8),
        *[(full_address, 1.0)] * 3,
        ("EASTON OH", 0.1),
    ]
    assert bag(repairs, "address", "repaired", "score", "lon") == Counter(
        (text, *repair, -79.5) for text, repair in zip(tags, expected)
    )


def test_rewrite_returns_one_valid_address_or_null(frame):
    # Synthetic data that includes typical tagger errors for these inputs.
    base_tags = "number street street city state"
    note = " please ring the bell" * 40
    cases = [
        (
            "1043 1ST TER NEVOGFIRTH XA 38500; 2200 JOREDEE HWY 38500",
            f"{base_tags} street other city street zip",
            None,
        ),
        (
            "1 Elm Rd Easton OH 04501; 2 Oak Ave",
            f"{base_tags} zip number street street",
            None,
        ),
        (
            f"1 Elm Rd Easton OH 04501{note}",
            f"{base_tags} zip" + " other city" * 80,
            None,
        ),
        (f"1 Elm Rd Easton{note}", "number street street" + " city" * 161, None),
        (
            f"1 Elm Rd Easton OH 04501{note}",
            f"{base_tags} zip" + " other" * 160,
            "04501",
        ),
        ("1 Elm Rd Easton OH 45011234", f"{base_tags} zip", "04501"),
        ("1 Elm Rd Easton OH 4501-1234", f"{base_tags} zip", "04501"),
        ("1 Elm Rd Easton OH 450112345", f"{base_tags} zip", "45011"),
        ("1 Elm Rd Easton OH 4501123", f"{base_tags} zip", ""),
    ]
    rows = [(text, tags.split()) for text, tags, _ in cases]
    result = rewrite_addresses(
        frame(rows, "address string, predicted_tags array<string>")
    )
    assert dict(result.collect()) == {
        text: None if zip_code is None else f"1 ELM RD EASTON OH {zip_code}".strip()
        for text, _, zip_code in cases
    }


def test_rewrites_agree_between_predicted_and_holdout_tags(spark, medium_dir):
    samples = Dataset(spark, medium_dir).read("tagged_addresses")
    holdout = filter_valid_samples(samples.where("holdout"))
    predicted = dict(
        rewrite_addresses(AddressTagger.train(samples).tag(holdout)).collect()
    )
    expected = rewrite_addresses(
        holdout.withColumnRenamed("word_tags", "predicted_tags")
    ).collect()
    assert np.mean([predicted[text] == repaired for text, repaired in expected]) >= 0.9


def test_rewrite_plan_avoids_higher_order_functions(frame):
    rows = [("7b Elm Rd #2 4501", ["number", "street", "street", "unit", "zip"])]
    tagged = frame(rows, "address string, predicted_tags array<string>").repartition(2)
    rewritten = rewrite_addresses(tagged)
    assert "lambdafunction" not in physical_plan(rewritten)
    assert bag(rewritten, "repaired") == {("7 ELM RD 04501",): 1}
