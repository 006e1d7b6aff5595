import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader

from tallywick.operators.slices import MIN_SLICE_ROWS_KEY
from tallywick.session import build_session, settings
from tests import odd_tables


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("tests", options)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def tiny_slices(spark):
    """Lower the minimum slice size so that a key with a few dozen rows is split into slices."""
    with settings(spark, {MIN_SLICE_ROWS_KEY: "4"}):
        yield


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Return a directory of small tables with edge-case rows."""
    table_dir = tmp_path_factory.mktemp("odd tables")
    odd_tables.write_all_tables(table_dir)
    return str(table_dir)


@pytest.fixture(scope="session")
def table_dirs(data_root, odd_dir):
    return {"generated": str(data_root / "sf0.001"), "odd": odd_dir}


@pytest.fixture(params=["generated", "odd"])
def data_dir(request, table_dirs):
    return table_dirs[request.param]


@pytest.fixture
def loaded_paths(monkeypatch):
    """Record the paths passed to ``DataFrameReader.load``."""
    paths, original_load = [], DataFrameReader.load

    def load_spy(reader, path, **options):
        paths.extend([path] if isinstance(path, str) else path)
        return original_load(reader, path, **options)

    monkeypatch.setattr(DataFrameReader, "load", load_spy)
    return paths
