import pytest

from tests.support import LARGE_INPUT_SETTINGS, create_isolated_session


@pytest.fixture(scope="session")
def small(spark):
    return create_isolated_session(spark)


@pytest.fixture(scope="session")
def large(spark):
    """Return a session that simulates large inputs: broadcasts are disabled and a few dozen rows trigger slicing."""
    return create_isolated_session(spark, LARGE_INPUT_SETTINGS)
