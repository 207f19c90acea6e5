import pytest

from tests.awkward import make_table_sets
from tests.support import sample_dir, start_spark, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_spark(tmp_path_factory.mktemp("shared"))


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> dict[str, str]:
    """Return the directories of the sample and synthetic datasets, keyed by name."""
    root = tmp_path_factory.mktemp("tables")
    synthetic_dirs = {
        name: write_tables(root / name, **tables)
        for name, tables in make_table_sets().items()
    }
    return {"sample": sample_dir("sf0.01"), **synthetic_dirs}


@pytest.fixture(params=["sample", *make_table_sets()])
def data_dir(request, data_dirs) -> str:
    """Parametrize a test over every dataset directory."""
    return data_dirs[request.param]


@pytest.fixture(scope="session")
def sample(data_dirs) -> str:
    return data_dirs["sample"]


@pytest.fixture(scope="session")
def awkward(data_dirs) -> str:
    return data_dirs["awkward"]
