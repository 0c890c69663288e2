"""Fixtures for small document tables. All text in these tests is synthetic."""

import pytest
from pyspark.sql.functions import expr, lit

from tests.llm.texts import CONFLICTING_COLUMNS, DOCUMENTS_SCHEMA


@pytest.fixture(scope="session")
def documents(frame):
    """Return a ``(doc_id, text)`` DataFrame factory that adds columns to test name collisions."""

    def create_documents(rows):
        extra_cols = [lit("own").alias(name) for name in CONFLICTING_COLUMNS]
        return frame(rows, DOCUMENTS_SCHEMA).select(
            "*", *extra_cols, expr("map(1, 2)").alias("a.map")
        )

    return create_documents
