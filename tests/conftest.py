import os

import pytest
from pyspark.sql import SparkSession

from cleanmart.operators import components, distances, duplicates, numbering, skew
from cleanmart.runtime.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a local session in a DST time zone, since results must not depend on the zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_data() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def sample_data() -> str:
    return data_folder("sf0.01")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    """Lower every size threshold so that small inputs exercise the large-scale code paths."""
    monkeypatch.setattr(skew, "SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(skew, "ROWS_PER_PIECE", 2)
    monkeypatch.setattr(skew, "ALWAYS_HOT_ROWS", 2)
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 5)
    monkeypatch.setattr(numbering, "MAX_ROWS_PER_RANGE", 50)
    monkeypatch.setattr(numbering, "MIN_ROWS_PER_RANGE", 1)
    monkeypatch.setattr(numbering, "SAMPLES_PER_RANGE", 2)
    monkeypatch.setattr(duplicates, "RECORDS_PER_BLOCK", 2)
    monkeypatch.setattr(components, "REMAINDER_LINKS", 3)
    monkeypatch.setattr(distances, "LINKS_PER_TASK", 5)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(params=["small", "huge"])
def any_scale(request):
    """Run a test once with the default thresholds and once with `as_if_huge`."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
