import os

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


def make_tables(spark, uploads, lines):
    """Small ``uploads`` and ``upload_lines`` tables built by a test.

    ``uploads`` is a list of ``(upload_id, object_name)``; ``lines`` a list of
    ``(upload_id, line_no, value)``.
    """
    import datetime as dt

    u = spark.createDataFrame(
        [(i, n, None, f"s3n://bucket/{n}", dt.datetime(2016, 2, 1, 0, 0, k), dt.datetime(2016, 2, 2),
          None) for k, (i, n) in enumerate(uploads)],
        "upload_id bigint, object_name string, mime_type string, url string, "
        "uploaded_at timestamp_ntz, sign_expires_at timestamp_ntz, acl string")
    l = spark.createDataFrame(lines, "upload_id bigint, line_no bigint, value string")
    return u, l
