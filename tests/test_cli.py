"""The command line runs a job and writes its rows below the chosen folder."""

from __future__ import annotations

import pytest

from pitchline.__main__ import main
from pitchline.sources.store import Store


def test_run_writes_the_job_rows(spark, sf001, tmp_path):
    out = str(tmp_path / "out")
    assert main(["run", "league_table", sf001, "--out", out]) == 0
    assert Store(spark, out).read("league_table").count() > 0


def test_unknown_job_is_refused(sf001, tmp_path):
    with pytest.raises(SystemExit):
        main(["run", "no_such_job", sf001, "--out", str(tmp_path / "out")])
