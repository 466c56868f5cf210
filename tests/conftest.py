import os
import uuid
from pathlib import Path

import pytest

from landfall.operators.hot_keys import HOT_KEY_ROWS_SETTING
from landfall.operators.joins import BROADCAST_BYTES_SETTING
from landfall.session import MAX_FILE_WRITERS_SETTING, create_session
from tests import worked_example
from tests.odd_tables import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = create_session("landfall tests", "local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    original_settings = {}

    def set_config(name: str, value: object) -> None:
        original_settings.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_config
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Force large-table code paths by disabling broadcasts and lowering the hot key threshold."""
    configure(BROADCAST_BYTES_SETTING, -1)
    configure(HOT_KEY_ROWS_SETTING, 20)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def default_writers(spark, configure):
    """Use Spark's default sort-based partitioned writes, as an externally created session would."""
    configure(MAX_FILE_WRITERS_SETTING, 0)
    spark.conf.unset(MAX_FILE_WRITERS_SETTING)


@pytest.fixture
def mounted(spark, tmp_path):
    """Mount `tmp_path` at a ViewFS URI that only the session's Hadoop configuration can resolve."""
    mount_table = f"mount{uuid.uuid4().hex}"
    link_key = f"fs.viewfs.mounttable.{mount_table}.link./inbox"
    spark._jsc.hadoopConfiguration().set(link_key, tmp_path.as_uri())
    return f"viewfs://{mount_table}/inbox"


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the smallest sample dataset."""
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def learning_dir():
    """Return the path to a sample dataset large enough for model training."""
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Return the path to the largest sample dataset."""
    return _get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def example_dir(tmp_path_factory):
    return worked_example.deliver(tmp_path_factory.mktemp("example"))


@pytest.fixture(scope="session")
def example_lookups(spark, example_dir):
    return worked_example.lookups(spark, example_dir)


def _get_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))
