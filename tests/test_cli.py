"""The command-line runner lists jobs and writes a job's result as Parquet."""

from __future__ import annotations

import tempfile

from vigil.__main__ import jobs, main


def test_lists_every_job(capsys):
    assert main(["list"]) == 0
    names = [line.split(":")[0] for line in capsys.readouterr().out.splitlines()]
    assert names == sorted(jobs()) and "detect_alerts" in names and len(names) >= 60


def test_runs_a_job(spark, data_root):
    out = tempfile.mkdtemp(prefix="cli-test-") + "/result"
    assert main(["top_source_ips", f"{data_root}/sf0.001", out]) == 0
    assert spark.read.parquet(out).count() == 10


def test_detection_stream_starts_and_restarts(spark, data_root, tmp_path):
    from vigil.__main__ import main
    from vigil.sources import sinks

    command = ["detect", f"{data_root}/sf0.001/topic_records.parquet", f"{tmp_path}/alerts",
               "--checkpoint", f"{tmp_path}/checkpoint"]
    assert main(command) == 0
    first = sinks.read_alerts(spark, f"{tmp_path}/alerts").count()
    assert first > 0
    assert main(command) == 0
    assert sinks.read_alerts(spark, f"{tmp_path}/alerts").count() == first
