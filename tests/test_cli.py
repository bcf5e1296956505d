"""The command-line runner writes a job's result and refuses unknown jobs."""

from __future__ import annotations

import pytest

from rewardlens.__main__ import main, resolve
from rewardlens.context import new_work_dir
from rewardlens.plans import sessions


def test_runner_writes_job_result(spark, sf0001):
    out = new_work_dir(spark, "t-cli")
    main(["sessions.session_attribution", sf0001, out])
    written = spark.read.parquet(out)
    assert written.count() == sessions.session_attribution(spark, sf0001).count()
    with pytest.raises(Exception):
        main(["sessions.session_attribution", sf0001, out])


@pytest.mark.parametrize("job", ["nosuch.job", "sessions", "sessions._pairs", "os.system"])
def test_runner_rejects_unknown_jobs(job):
    with pytest.raises(SystemExit):
        resolve(job)
