"""Drift of grades between load batches against exact distributions."""

from __future__ import annotations

import numpy as np
import pytest

from pitchline.operators import staging
from pitchline.operators.drift import grade_drift
from pitchline.operators.warehouse import GRADE_SERIES
from pitchline.sources.tables import Tables


def assert_near_exact(valid, found):
    assert len(found) == valid.ingest_seq.nunique() * len(GRADE_SERIES)
    for r in found:
        grades = valid[GRADE_SERIES[r.series]]
        now, then = np.sort(grades[valid.ingest_seq == r.ingest_seq]), np.sort(grades[valid.ingest_seq < r.ingest_seq])
        assert r.grades == len(now)
        assert (now <= r.median).mean() >= 0.49 and (now >= r.median).mean() >= 0.49
        if len(then):
            at = np.union1d(now, then)
            exact = np.abs(np.searchsorted(now, at, "right") / len(now) - np.searchsorted(then, at, "right") / len(then)).max()
            assert r.drift == pytest.approx(exact, abs=0.01)
        else:
            assert r.drift is None


def test_staged_batches(spark, odd_dir):
    valid = staging.valid_grade_rows(Tables(spark, odd_dir).grade_rows)
    assert_near_exact(valid.toPandas(), grade_drift(valid).collect())


def test_large_batches_of_fine_grades(spark):
    columns = [f"{3 + k} + 3 * rand({k}) + if(id % 5 = 4, 0.5, 0) AS {c}" for k, c in enumerate(GRADE_SERIES.values())]
    valid = spark.range(60000).selectExpr("id % 5 AS ingest_seq", *columns)
    assert_near_exact(valid.toPandas(), grade_drift(valid).collect())
