"""Check that every job that writes output resumes to the same result after a crash in any step."""

import inspect
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from rowsteward.plans.catalog import JOBS, get_equivalent_sql
from rowsteward.sources.manifest import Manifest
from tests.support import assert_matches_sql, to_multiset

WRITING_JOBS = [
    job for job in JOBS.values() if "output_dir" in inspect.signature(job).parameters
]


class Stopped(Exception):
    """Raised to simulate a process crash."""


@pytest.fixture
def stops(monkeypatch, tmp_path):
    """Crash each step once between its data write and manifest commit. Return the crash points."""
    original_publish = Manifest.publish
    crash_points = []

    def publish_on_retry(manifest, spark, root):
        (step,) = (
            name
            for name, version_number in manifest.steps.items()
            if version_number == manifest.number
        )
        crash_point = root, step, manifest.batches.get(step)
        if str(tmp_path) in root and crash_point not in crash_points:
            crash_points.append(crash_point)
            raise Stopped("stopped for the test")
        original_publish(manifest, spark, root)

    monkeypatch.setattr(Manifest, "publish", publish_on_retry)
    return crash_points


def get_file_mtimes(directory: Path):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


@pytest.mark.parametrize("job", WRITING_JOBS, ids=lambda job: job.__name__)
def test_job_resumes_after_crash_in_every_step(spark, small_dir, tmp_path, stops, job):
    result_df = None
    while result_df is None:
        try:
            result_df = job(spark, small_dir, str(tmp_path))
        except (Stopped, StreamingQueryException) as exc:
            assert "stopped for the test" in str(exc)
    assert stops
    if get_equivalent_sql(job):
        assert_matches_sql(job, result_df, small_dir)
    else:
        assert to_multiset(result_df) == to_multiset(job(spark, small_dir))

    mtimes_before_rerun = get_file_mtimes(tmp_path)
    assert to_multiset(job(spark, small_dir, str(tmp_path))) == to_multiset(result_df)
    assert get_file_mtimes(tmp_path) == mtimes_before_rerun
