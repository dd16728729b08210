import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 (and the odd-rows copy)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from kestrel.session import build_session
    ckpt = str(tmp_path_factory.mktemp("checkpoints"))
    wh = str(tmp_path_factory.mktemp("warehouse"))
    s = build_session("local[4]", app="kestrel-tests", shuffle_partitions=8,
                      checkpoint_dir=ckpt, extra={"spark.sql.warehouse.dir": wh})
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture()
def small_buckets(spark):
    """Cut ordered scans into tiny ranges so cross-range carries are exercised."""
    from kestrel.operators.scan import ROWS_PER_BUCKET_CONF
    spark.conf.set(ROWS_PER_BUCKET_CONF, "40")
    yield
    spark.conf.unset(ROWS_PER_BUCKET_CONF)


@pytest.fixture()
def feeds(spark, tmp_path):
    """Write small hand-built feeds to a folder laid out like the real ones."""
    from kestrel.sources.schemas import FEEDS

    def write(**tables):
        base = str(tmp_path / "feeds")
        for name, rows in tables.items():
            spark.createDataFrame(rows, FEEDS[name]).coalesce(1).write.mode("overwrite").parquet(
                f"{base}/{name}.parquet")
        return base
    return write
