"""The command-line entry point runs a job and writes its result without overwriting."""

from __future__ import annotations

import pytest

from encore.__main__ import main
from encore.session import fresh_dir


def test_runs_a_job_and_refuses_an_existing_output(spark, sf_small):
    out = fresh_dir(spark, "cli")
    assert main(["track_labels", sf_small, out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["id", "label"] and written.count() > 0
    with pytest.raises(Exception):
        main(["track_labels", sf_small, out])
