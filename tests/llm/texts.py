"""Synthetic text, edge-case documents and plain Python helpers for computing expected results."""

import re
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = "doc_id long, text string"
# Output and intermediate column names that input columns may collide with.
CONFLICTING_COLUMNS = """
    doc_no _0 _salt origin value name data kept keep_id removed kept_text words n_words
    contaminated class_id n_links node first shard slot Score predicted token_ids decoded
""".split()

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def random_prose(rng, n_words):
    words = (rng.choices("abcdefghé", k=rng.randint(2, 7)) for _ in range(n_words))
    return " ".join(map("".join, words))


def edge_case_documents(rng):
    """Return rows covering null, empty and very long text, duplicates, and null or repeated IDs."""
    text_a = random_prose(rng, 60)
    text_b = random_prose(rng, 60)
    long_text = random_prose(rng, 50_000)
    return [
        (-5, None),
        (-4, ""),
        (-3, " \t\n"),
        (-2, "!!! ???"),
        (-1, "東京 \U0001f600 \0"),
        (900, text_a),
        (900, text_a),
        (900, text_b),
        (None, text_a),
        (None, random_prose(rng, 60)),
        (None, None),
        (901, long_text),
        (2**63 - 1, long_text),
        (902, f"{long_text} end"),
    ]


def sort_in_corpus_order(rows):
    return sorted(
        rows, key=lambda row: (row[0] is None, row[0], row[1] is not None, row[1])
    )


def extract_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def read_sample_rows(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def run_sql(query, data_dir):
    with duckdb.connect() as conn:
        for table_name in ("documents", "benchmark"):
            conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return conn.sql(query).to_arrow_table()
