"""The command line lists the jobs and writes a job's result table."""

import os

from conftest import data_dir
from kestrel.cli import main


def test_list_names_every_job(capsys):
    from kestrel.plans import JOBS
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert all(f"{name}:" in out for name in JOBS)


def test_run_writes_result_table(spark, tmp_path):
    out = str(tmp_path / "hot")
    base = os.path.join(data_dir(), "sf0.001")
    assert main(["run", "hot_items_top3", "--data", base, "--out", out]) == 0
    back = spark.read.parquet(out)
    assert back.columns == ["window_start", "window_end", "item_id", "cnt", "rk"]
    assert back.count() > 0
