"""Batching helpers that limit Python worker memory usage regardless of text length."""

import re
from collections.abc import Iterable, Iterator, Sized
from typing import TypeVar

from pyspark.sql import SparkSession

from curbline.session import register_module_by_value

register_module_by_value(__name__)

ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BATCH_BYTES = 4 * 2**20

Item = TypeVar("Item", bound=Sized)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at ``MAX_BATCH_BYTES``.

    Text processing needs many times the input size in memory, which the default doesn't allow for.
    """
    amount, unit = re.match(
        "([0-9]+)([kmg]?)", spark.conf.get(ARROW_BATCH_CONFIG_KEY).lower()
    ).groups()
    if int(amount) * 1024 ** "bkmg".index(unit or "b") > MAX_BATCH_BYTES:
        spark.conf.set(ARROW_BATCH_CONFIG_KEY, str(MAX_BATCH_BYTES))


def batch_by_length(items: Iterable[Item], target_length: int) -> Iterator[list[Item]]:
    """Batch consecutive items, yielding each batch once its total length reaches ``target_length``."""
    batch, batch_length = [], 0
    for item in items:
        batch.append(item)
        batch_length += len(item)
        if batch_length >= target_length:
            yield batch
            batch, batch_length = [], 0
    if batch:
        yield batch
