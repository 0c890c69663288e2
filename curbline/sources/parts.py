"""An append-only Parquet table made of numbered parts, each committed atomically."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod
from pyspark.sql.types import StructType

from curbline.schemas import LONG, conform_to_schema, empty_frame, build_schema
from curbline.sources.hadoop import FileStore

PART_COLUMN = "_part"


def write_marked(rows: DataFrame, folder: str, partition_by: str | None = None) -> None:
    """Write Parquet files to a directory, adding a ``_SUCCESS`` marker on completion.

    Output from a previous attempt is moved to a hidden directory, which readers ignore.
    """
    file_store = FileStore(rows.sparkSession, folder)
    if file_store.exists(folder):
        parent, _, name = file_store.uri.rpartition("/")
        file_store.move(folder, f"{parent}/.{name}.abandoned-{uuid.uuid4().hex}")
    writer = rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.parquet(folder, partitionBy=partition_by)


def is_complete(file_store: FileStore, folder: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker from ``write_marked``."""
    return file_store.exists(f"{folder}/_SUCCESS")


def split_into_batches(rows: DataFrame, folder: str, n_batches: int) -> list[str]:
    """Split rows round-robin into Parquet directories in one pass and return their paths."""
    batch_number = pmod(monotonically_increasing_id(), lit(n_batches))
    write_marked(rows.withColumn(PART_COLUMN, batch_number), folder, PART_COLUMN)
    part_numbers = FileStore(rows.sparkSession, folder).partition_numbers(
        folder, PART_COLUMN
    )
    return [f"{folder}/{PART_COLUMN}={part}" for part in part_numbers]


class MultipartTable:
    """A table with one subdirectory per part, committed by Spark's ``_SUCCESS`` marker.

    Readers ignore uncommitted parts, and a retry moves them to a hidden directory. Committed
    parts are never rewritten, which makes work units and micro-batches idempotent.
    Concurrent writers are not supported. Parts can be partitioned further with
    ``partition_by``, which must name the schema's last column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._partition_by = partition_by
        self._files = FileStore(spark, path)

    def _folder(self, part_number: int) -> str:
        return f"{self.path}/{PART_COLUMN}={part_number}"

    def has(self, part_number: int) -> bool:
        """Return whether the part is committed."""
        return is_complete(self._files, self._folder(part_number))

    def finished(self, after: int = -1) -> list[int]:
        """List the committed part numbers greater than ``after``, in ascending order."""
        part_numbers = self._files.partition_numbers(self.path, PART_COLUMN)
        return [part for part in part_numbers if part > after and self.has(part)]

    def partitions(self, part_number: int) -> list[int]:
        """List a part's values for the integer partition column ``partition_by``."""
        return self._files.partition_numbers(
            self._folder(part_number), self._partition_by
        )

    def next_number(self) -> int:
        """Return the part number that follows the last committed part."""
        return max(self.finished(), default=-1) + 1

    def write(self, part_number: int, rows: DataFrame) -> None:
        """Write rows as the given part, unless it is already committed."""
        if not self.has(part_number):
            write_marked(
                conform_to_schema(rows, self.schema),
                self._folder(part_number),
                self._partition_by,
            )

    def read_parts(self, part_numbers: Sequence[int]) -> DataFrame:
        """Read the given committed parts, with each row's part number in ``PART_COLUMN``."""
        read_schema = build_schema(self.schema, **{PART_COLUMN: LONG})
        if not part_numbers:
            return empty_frame(self.spark, read_schema)
        reader = self.spark.read.schema(read_schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, part_numbers))

    def read(self) -> DataFrame:
        """Read all committed parts."""
        return self.read_parts(self.finished()).drop(PART_COLUMN)
