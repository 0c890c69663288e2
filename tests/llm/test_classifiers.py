"""Test quality and toxicity models on held-out labels. Insults and misspellings are synthetic."""

from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from curbline.llm import (
    drop_toxic,
    fit_quality,
    fit_toxicity,
    runs,
    score_quality,
    score_toxicity,
)
from curbline.llm.quality import QualityModel, split_passages, passage_features
from curbline.llm.toxicity import PASSAGE_CHARS, ToxicityModel
from curbline.llm.training import SampleLimits, collect_labelled_sample
from tests.compare import bag
from tests.conftest import sample_folder
from tests.llm.texts import edge_case_documents, random_prose, read_sample_rows

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
INSULTS = ["numbskull", "blockhead", "nincompoop"]
CLASSIFIERS = [(fit_quality, score_quality), (fit_toxicity, score_toxicity)]
RUNS = [
    (runs.quality_scores, "quality", (4, 2), 0.7),
    (runs.toxicity_scores, "toxic", (5, 0), 0.5),
]


@pytest.fixture
def insult_model(draw):
    texts = [random_prose(draw, draw.randrange(5, 200)) for _ in range(300)]
    texts[:60] = [
        f"{text} {' '.join(draw.choices(INSULTS, k=2))}" for text in texts[:60]
    ]
    return ToxicityModel.fit(texts, np.array([1.0] * 60 + [0.0] * 240))


def labels_and_holdout(data_dir, label_col, n_folds, fold):
    labels = dict(read_sample_rows(data_dir, "labels", "doc_id", label_col))
    return labels, {
        doc_id for doc_id in labels if crc32(b"%d" % doc_id) % n_folds == fold
    }


@pytest.mark.parametrize(("run", "label", "holdout", "threshold"), RUNS)
def test_holdout_recall_is_high_for_both_classes(spark, run, label, holdout, threshold):
    # The smaller samples have too few held-out toxic documents to measure recall.
    data_dir = sample_folder("sf0.1")
    labels, holdout_ids = labels_and_holdout(data_dir, label, *holdout)
    scored = {row.doc_id: row for row in run(spark, data_dir).collect()}
    assert len(scored) == len(read_sample_rows(data_dir, "documents", "doc_id"))
    assert all(row.predicted == (row.score >= threshold) for row in scored.values())
    assert {doc_id for doc_id in labels if scored[doc_id].held_out} == holdout_ids
    for value in (0, 1):
        is_correct = [
            scored[doc_id].predicted == value
            for doc_id in holdout_ids
            if labels[doc_id] == value
        ]
        assert np.mean(is_correct) >= 0.9


@pytest.mark.parametrize(("run", "label", "holdout"), [case[:3] for case in RUNS])
def test_scores_depend_only_on_text_and_training_labels(
    spark, small_dir, tmp_path, run, label, holdout
):
    labels, holdout_ids = labels_and_holdout(small_dir, label, *holdout)
    flipped = [value ^ (doc_id in holdout_ids) for doc_id, value in labels.items()]
    pq.write_table(
        pa.table({"doc_id": list(labels), label: flipped}), tmp_path / "labels.parquet"
    )
    text_only_docs = pq.read_table(
        f"{small_dir}/documents.parquet", columns=["doc_id", "text"]
    )
    pq.write_table(text_only_docs, tmp_path / "documents.parquet")
    baseline_df, modified_df = (
        run(spark, str(path)).select("doc_id", "score")
        for path in (small_dir, tmp_path)
    )
    assert dict(baseline_df.collect()) == pytest.approx(dict(modified_df.collect()))


@pytest.mark.parametrize(("fit", "score"), CLASSIFIERS)
def test_fits_and_scores_edge_case_documents(documents, frame, draw, fit, score):
    rows = edge_case_documents(draw)
    labels = [
        (900, 1, 1),
        (900, 0, 0),
        (901, 1, 0),
        (None, 1, 1),
        (-1, None, 7),
        (77, 0, 1),
    ]
    model = fit(documents(rows), frame(labels, LABELS_SCHEMA))
    scored = score(documents(rows), model).collect()
    assert len(scored) == len(rows)
    for row in scored:
        assert 0 <= row.score <= 1 and row.predicted in (0, 1) and row.value == "own"
        assert row.score == pytest.approx(model.scores([row.text or ""])[0])


@pytest.mark.parametrize(("fit", "score"), CLASSIFIERS)
def test_predicts_negative_class_without_training_data(documents, frame, fit, score):
    model = fit(documents([]), frame([], LABELS_SCHEMA))
    assert (model.scores(["", "Any text at all."]) < 0.5).all()
    assert not bag(score(documents([]), model), "score", "predicted")


@pytest.mark.parametrize(
    ("bound", "n_texts"), [(SampleLimits(7, 999), 7), (SampleLimits(99, 35), 3)]
)
def test_sample_respects_limits_without_truncating_texts(
    documents, frame, bound, n_texts
):
    docs_df = documents([(n, f"{n % 20:010}") for n in range(60)])
    labels_df = frame([(n, n % 2, 0) for n in range(60)], LABELS_SCHEMA)
    (empty_text, *texts), labels = collect_labelled_sample(
        docs_df, labels_df, "quality", bound
    )
    assert len(set(texts)) == len(texts) == n_texts
    assert (empty_text, labels.tolist()) == (
        "",
        [0, *(int(text) % 2 for text in texts)],
    )


@pytest.mark.usefixtures("as_if_large")
def test_sample_uses_majority_vote_for_hot_key_and_ignores_invalid_labels(
    documents, frame
):
    docs_df = documents([(1, "often")] * 200 + [(2, "tied"), (3, "junk")])
    votes = (
        [(1, "0")] * 101
        + [(1, "1")] * 100
        + [(2, "0"), (2, "1"), (3, "0.7"), (3, "maybe")]
    )
    labels_df = frame(votes, "doc_id int, toxic string")
    texts, labels = collect_labelled_sample(docs_df, labels_df, "toxic", SampleLimits())
    assert dict(zip(texts, labels)) == {"": 0, "often": 0, "tied": 1}


def test_attention_gradients_match_finite_differences(draw):
    texts = [random_prose(draw, 150), "$$ BUY $$ " * 40 + random_prose(draw, 90), ""]
    labels = np.array([1, 0, 0])
    passages, sizes = split_passages(texts)
    model = QualityModel.untrained()

    def compute_loss():
        return -np.log(np.abs(1 - labels - model.scores(texts))).mean()

    for name, gradient in model.gradients(
        passage_features(passages), sizes, labels
    ).items():
        step = 1e-6 * np.random.default_rng(0).normal(size=gradient.shape)
        initial_loss = compute_loss()
        model.weights[name] += step
        assert compute_loss() - initial_loss == pytest.approx(
            (gradient * step).sum(), rel=1e-2
        )
        model.weights[name] -= step


def test_attention_focuses_on_spam_passage(draw):
    spam = " $$$ CLICK 1234 !!!" * 14
    clean_texts = [random_prose(draw, draw.randrange(50, 900)) for _ in range(100)]
    spam_texts = [
        text[: len(text) // 2] + spam + text[len(text) // 2 :] for text in clean_texts
    ]
    model = QualityModel.fit(
        clean_texts + spam_texts, np.array([1.0] * 100 + [0.0] * 100), n_steps=300
    )
    text = random_prose(draw, 900)
    attention, _, _ = model.weigh_passages([text + spam])
    assert attention[-2:].sum() > 0.5
    assert model.scores([text + spam])[0] < 0.3 < 0.7 < model.scores([text])[0]


def test_classifies_unseen_misspellings_as_toxic(insult_model, draw):
    endings = [
        "numbskul b1ockhead",
        "NUMMBSKULL, nincompoops!",
        "bloockhead nincomp00p",
        "be kind",
    ]
    scores = insult_model.scores(
        [f"{random_prose(draw, 80)} {ending}" for ending in endings]
    )
    assert (scores >= 0.5).tolist() == [True, True, True, False]


def test_drops_long_document_ending_in_insults(insult_model, documents, draw):
    text = random_prose(draw, 20_000)
    docs_df = documents(
        [(1, text), (2, text + " numbskull blockhead" * 100), (3, None)]
    )
    filtered_df = drop_toxic(docs_df, insult_model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert sorted(bag(filtered_df, "doc_id", "Score")) == [(1, "own"), (3, "own")]


def test_detects_short_toxic_span_anywhere_in_long_text(insult_model, draw):
    text = random_prose(draw, 50_000)
    toxic_span = f" {' '.join(INSULTS * 2)} "
    offsets = [
        0,
        PASSAGE_CHARS // 2 - 30,
        PASSAGE_CHARS - 30,
        len(text) // 2,
        len(text),
    ]
    toxic_texts = [text[:offset] + toxic_span + text[offset:] for offset in offsets]
    scores = insult_model.scores(
        [doc for toxic_text in toxic_texts for doc in (toxic_text, text)]
    )
    assert (scores >= 0.5).tolist() == [True, False] * len(offsets)
