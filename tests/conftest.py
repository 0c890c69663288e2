"""Shared fixtures for the Spark session, sample data and a small hand-built street index."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from curbline import StreetIndex, build_session, load_suffixes, schemas
from curbline.dataset import TABLES
from curbline.operators import components, skew
from tests import odd_rows
from tests.tangled_rows import generate_random_rows


def as_records(rows, schema):
    return [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            # Allow one task retry to mimic a cluster.
            "spark.master": "local[*,2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a non-UTC zone, since results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/Chicago",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # On small test data, the optimizing JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
        }
    )
    yield session
    session.stop()


def sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample data", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory):
    """Return a directory of the small sample tables with edge-case and random rows appended."""
    data_dir = tmp_path_factory.mktemp("odd")
    random_rows = generate_random_rows()
    for name, schema in TABLES.items():
        table = pq.read_table(f"{small_dir}/{name}.parquet")
        records = as_records(
            odd_rows.ROWS.get(name, []) + random_rows.get(name, []), schema
        )
        extra_rows = pa.Table.from_pylist(records, table.schema)
        pq.write_table(
            pa.concat_tables([table, extra_rows]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def frame(spark):
    """Return a DataFrame factory that takes tuples or dicts and a StructType or DDL schema."""

    def create_df(rows, schema):
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        records = as_records(rows, schema)
        if not records:
            return schemas.empty_frame(spark, schema)
        columns = {
            name: [record.get(name) for record in records] for name in schema.names
        }
        return spark.createDataFrame(pa.table(columns), schema)

    return create_df


@pytest.fixture(scope="session")
def addresses(frame):
    """Return a factory for ``(id, address)`` DataFrames with sequential IDs starting at 0."""

    def create_addresses(*texts):
        return frame(
            [(str(n), text) for n, text in enumerate(texts)],
            "id string, address string",
        )

    return create_addresses


@pytest.fixture(scope="session")
def suffixes(frame):
    return load_suffixes(frame(odd_rows.SUFFIXES.items(), schemas.STREET_SUFFIXES))


@pytest.fixture(scope="session")
def index(frame, suffixes):
    return StreetIndex.build(
        frame(odd_rows.SEGMENTS, schemas.STREET_SEGMENTS), suffixes
    )


@pytest.fixture
def draw():
    return random.Random(7)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Force large-scale code paths on small data: no auto-broadcast, many tasks, salted keys."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 5)
    monkeypatch.setattr(components, "EDGES_PER_TASK", 20)
