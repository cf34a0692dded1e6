import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from hearthmart.session import build_session
from tests.helpers import run_sql, settings
from tests.messy_tables import TABLES, write_messy_tables, write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "2",
            "spark.driver.memory": "6g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def like_a_cluster(spark) -> Iterator[None]:
    """Plan small inputs the way large ones are planned: many partitions and no broadcast."""
    with settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield


@pytest.fixture(params=["one partition", "many partitions"])
def any_layout(request) -> None:
    """Run a test with both single-partition and multi-partition query plans."""
    if request.param == "many partitions":
        request.getfixturevalue("like_a_cluster")


def _get_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale_factor}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Path to a dataset with hundreds of houses and about a thousand order lines."""
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Path to a dataset large enough to train accurate models."""
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def messy_dir(small_dir, tmp_path_factory) -> str:
    """Path to a copy of the small dataset with edge-case rows added."""
    return write_messy_tables(small_dir, tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def bare_dir(small_dir, tmp_path_factory) -> str:
    """Path to a dataset with seven training houses, no holdout rows and all other tables empty."""
    tables = {name: run_sql(f"FROM {name} LIMIT 0", small_dir) for name in TABLES}
    tables["house_train"] = run_sql(
        "FROM house_train WHERE house_id % 5 != 0 LIMIT 7", small_dir
    )
    return write_tables(tmp_path_factory.mktemp("bare"), tables)
