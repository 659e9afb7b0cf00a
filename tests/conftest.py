import io
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import SparkSession

from exportlake.session import local_rows


def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="exportlake-tests-")
    session = (SparkSession.builder.master("local[*]")
               .appName("exportlake-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.driver.memory", "4g")
               .config("spark.checkpoint.dir", scratch + "/checkpoints")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_dir(), "odd")


def make_zip(members: list[tuple[str, bytes | str]]) -> bytes:
    """An in-memory ZIP archive with the given members, in order."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members:
            zf.writestr(name, data.encode("utf-8") if isinstance(data, str) else data)
    return buf.getvalue()


def files_frame(spark, rows):
    """An export_files-shaped DataFrame from (tenant, side, generation, file_name, bytes)."""
    import datetime as dt
    data = [(i + 1, t, s, g, f, dt.datetime(2026, 1, 1), c) for i, (t, s, g, f, c) in enumerate(rows)]
    return local_rows(spark, data, "file_id bigint, tenant string, side string, generation int, file_name string, "
                                   "modified timestamp_ntz, content binary")
