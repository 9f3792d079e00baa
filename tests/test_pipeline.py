"""The staged run: same rows as the corpus job, stops at a failing stage, resumes."""

import tempfile
from collections import Counter

import pytest

from acervo.plans import jobs, pipeline
from acervo.plans.pipeline import RESULT_COLUMNS, STAGES, StageFailed, full_run, stage_attempts
from acervo.session import glob_paths, path_exists


def test_failure_stops_and_rerun_resumes(spark, sf001):
    run = tempfile.mkdtemp(prefix="acervo-run-")

    def broken(done):
        raise ValueError("decoder unavailable")

    with pytest.raises(StageFailed) as err:
        full_run(spark, sf001, run, builders={"text_extraction": broken})
    assert err.value.stage == "text_extraction"
    assert not path_exists(spark, f"{run}/corpus_build")
    for stage in STAGES[:4]:
        assert len(stage_attempts(spark, run, stage)) == 1
    assert glob_paths(spark, f"{run}/download_ledger/error_log-*")

    got = full_run(spark, sf001, run)
    for stage in STAGES[:4]:
        assert len(stage_attempts(spark, run, stage)) == 1, stage
    want = jobs.corpus_build(spark, sf001).select(*RESULT_COLUMNS)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


def test_stop_between_error_log_and_marker_can_resume(spark, sf0001, monkeypatch):
    run = tempfile.mkdtemp(prefix="acervo-run-")
    write = pipeline.write_text

    def stops(session, path, text):
        if "download_ledger" in path:
            raise OSError("stopped before the marker")
        write(session, path, text)

    monkeypatch.setattr(pipeline, "write_text", stops)
    with pytest.raises(OSError):
        full_run(spark, sf0001, run)
    monkeypatch.setattr(pipeline, "write_text", write)
    assert full_run(spark, sf0001, run).count() == jobs.corpus_build(spark, sf0001).count()
