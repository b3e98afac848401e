import os

import pytest
from pyspark.errors import AnalysisException

from sensorium import cli


def test_every_listed_job_is_available():
    names = set(cli.jobs())
    for name in ("points_by_tenant_day", "render_keys", "monitor_job", "registry_sync", "redeliveries_by_day"):
        assert name in names
    assert "sized_state" not in names


def test_run_a_job_to_parquet(spark, data_root, work_dir):
    out = f"{work_dir}/points_total"
    assert cli.main(["points_total", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).first().n > 0


def test_an_existing_folder_is_left_alone(spark, data_root, work_dir):
    kept = os.path.join(work_dir, "notes.txt")
    with open(kept, "w") as f:
        f.write("keep")
    with pytest.raises(AnalysisException):
        cli.main(["points_total", os.path.join(data_root, "sf0.001"), "--out", work_dir])
    assert os.path.exists(kept)
