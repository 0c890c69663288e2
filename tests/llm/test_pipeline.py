"""Test the pipeline on the sample documents, with synthetic cases injected for each stage."""

from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from curbline.llm import Tokenizer
from curbline.llm.tables import read_documents
from curbline.workspace import store
from tests.compare import bag
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    edge_case_documents,
    random_prose,
    read_sample_rows,
)


def make_data_dir(documents, source_dir, target_dir):
    pq.write_table(documents, target_dir / "documents.parquet")
    for table in ("labels", "benchmark"):
        (target_dir / f"{table}.parquet").symlink_to(f"{source_dir}/{table}.parquet")
    return str(target_dir)


def test_each_filter_stage_drops_its_injected_document(
    spark, medium_dir, tmp_path, draw
):
    sample = pq.read_table(f"{medium_dir}/documents.parquet")
    texts = dict(read_sample_rows(medium_dir, "documents", "doc_id", "text"))
    toxic_texts = [
        texts[doc_id]
        for doc_id, label in read_sample_rows(medium_dir, "labels", "doc_id", "toxic")
        if label
    ]
    benchmark_text = read_sample_rows(medium_dir, "benchmark", "text")[0][0]
    clean_text = random_prose(draw, 200)
    expected_drops = {
        "toxicity": (5001, " ".join(toxic_texts[:3])),
        "exact_dedup": (5002, clean_text.replace(" ", " \n")),
        "jaccard_join": (5003, f"{clean_text} and more"),
        "decontamination": (5004, f"{random_prose(draw, 50)} {benchmark_text}"),
    }
    injected_rows = [
        (5000, clean_text),
        *expected_drops.values(),
        *edge_case_documents(draw),
    ]
    records = [{"doc_id": doc_id, "text": text} for doc_id, text in injected_rows]
    table = pa.concat_tables([sample, pa.Table.from_pylist(records, sample.schema)])
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, [["own"] * len(table)])
    data_dir = make_data_dir(table, medium_dir, tmp_path)

    docs_df = read_documents(spark, data_dir)
    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = store(stage(spark, docs_df, data_dir))
        before, after = bag(docs_df, "doc_id", "text"), bag(
            filtered_df, "doc_id", "text"
        )
        assert filtered_df.dtypes == docs_df.dtypes and after <= before
        assert after.total() > 0.8 * before.total()
        assert [row for row in injected_rows[:5] if row in before - after] == [
            expected_drops[name]
        ]
        docs_df = filtered_df
    assert max(bag(docs_df, "text").values()) == 1
    decoded_rows = (
        Tokenizer.load(spark).decode(tokenize(spark, docs_df, data_dir)).collect()
    )
    assert len(decoded_rows) == docs_df.count()
    assert all(
        row.decoded == (row.text or "").encode() and row.kept == "own"
        for row in decoded_rows
    )


def test_tokenize_stage_round_trips_text(spark, documents, small_dir, draw):
    rows = edge_case_documents(draw)
    result_df = corpus_pipeline.tokenize(spark, documents(rows), small_dir)
    expected = [
        (doc_id, sha256((text or "").encode()).hexdigest(), "own")
        for doc_id, text in rows
    ]
    assert bag(result_df, "doc_id", "decoded_sha256", "decoded") == Counter(expected)


def test_empty_input_returns_no_rows(spark, small_dir, tmp_path):
    schema = pq.read_schema(f"{small_dir}/documents.parquet")
    result_df = corpus_pipeline.run(
        spark, make_data_dir(schema.empty_table(), small_dir, tmp_path)
    )
    assert result_df.columns == [
        *schema.names,
        "token_ids",
        "n_tokens",
        "decoded_sha256",
    ]
    assert result_df.isEmpty()
