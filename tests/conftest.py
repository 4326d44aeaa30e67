import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from slopewise.session import build_session
from slopewise.sources.tables import create_local_dataframe
from tests import awkward

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Skip checksum files, which would double the number of small file writes.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A large UTC offset and daylight saving time expose any time zone dependence.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that creates a DataFrame from a schema and row tuples."""
    return lambda schema, rows: create_local_dataframe(spark, list(rows), schema)


@pytest.fixture
def settings(spark):
    """Override Spark session configuration for the duration of a test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def samples() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(samples) -> str:
    """Return the path of a dataset with enough subscribers to measure model and sketch accuracy."""
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def write_tables(tmp_path_factory, sample_dir):
    """Write lists of dicts as Parquet tables using the sample schemas; omitted columns are null."""

    def write(**tables: list[dict]) -> str:
        output_dir = tmp_path_factory.mktemp("tables")
        for name, rows in tables.items():
            schema = pq.ParquetDataset(f"{sample_dir}/{name}.parquet").schema
            pq.write_table(
                pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
            )
        return str(output_dir)

    return write


@pytest.fixture(scope="session")
def awkward_dir(write_tables) -> str:
    return write_tables(**awkward.generate_tables(seed=1))


@pytest.fixture(scope="session")
def scattered_dir(tmp_path_factory, awkward_dir) -> str:
    """Return a directory of the edge-case tables, each split across five files."""
    output_dir = tmp_path_factory.mktemp("scattered")
    for source in Path(awkward_dir).iterdir():
        table = pq.read_table(source)
        (output_dir / source.name).mkdir()
        for part in range(5):
            pq.write_table(table[part::5], output_dir / source.name / f"{part}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(write_tables) -> str:
    return write_tables(**{name: [] for name in awkward.generate_tables(seed=1)})
