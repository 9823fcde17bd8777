import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from partwise import Warehouse
from partwise.runtime.session import local_settings, start_session
from tests.awkward_data import generate_edge_case_datasets
from tests.helpers import write_datasets

JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
    "-Djdk.lang.Process.launchMechanism=VFORK"
)

settings.register_profile(
    "spark",
    deadline=None,
    max_examples=5,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        "local[*]",
        {
            **local_settings(cores=8),
            "spark.driver.memory": "6g",
            # With thousands of tiny jobs, fast JIT compilation matters more than optimised code.
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.codegen.cache.maxEntries": "3000",
            # A large UTC offset and daylight saving expose any dependence on the time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample data at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def data_dir(request, data_root, tmp_path_factory):
    if request.param == "sample":
        return str(data_root / "sf0.001")
    rows_by_dataset = (
        generate_edge_case_datasets() if request.param == "awkward" else {}
    )
    return write_datasets(tmp_path_factory.mktemp(request.param), rows_by_dataset)
