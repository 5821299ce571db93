import os

import pytest

from tests import corner_cases
from tests.helpers import start_session


def pytest_addoption(parser):
    parser.addoption(
        "--dataset",
        action="append",
        help="run the dataset tests on this folder of TEST_DATA_DIR only; may be repeated",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--dataset") or [
            "sf0.001",
            "corner_cases",
        ]
        metafunc.parametrize("data_dir", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("checkpoints"))


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory):
    if request.param == "corner_cases":
        return corner_cases.write_dataset(tmp_path_factory.mktemp("corner_cases"))
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a dataset with enough history for training."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def written_plans(spark, monkeypatch, capsys):
    """Capture the physical plan of every write during the test, including materialized tables."""
    dataframe_cls, plans = type(spark.range(0)), []
    original_write = dataframe_cls.write

    def write_spy(df):
        df.explain()
        plans.append(capsys.readouterr().out)
        return original_write.fget(df)

    monkeypatch.setattr(dataframe_cls, "write", property(write_spy))
    return plans
