import os

import pytest

from reelwise.session import build_session
from reelwise.sources.workspace import scratch_scope
from tests import awkward_site
from tests.support import write_dataset

_JVM_OPTIONS = "-XX:+IgnoreUnrecognizedVMOptions -Xms3g -XX:+UseParallelGC -XX:+UseTransparentHugePages"


@pytest.fixture(scope="session")
def session(tmp_path_factory):
    spark = build_session(
        "reelwise-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # The next two settings reduce per-stage overhead, as tests run thousands of tiny stages.
            "spark.driver.extraJavaOptions": _JVM_OPTIONS,
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@pytest.fixture
def spark(session):
    """Yield the shared SparkSession and delete the test's scratch tables on teardown."""
    with scratch_scope(session):
        yield session


def sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **awkward_site.make_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))
