from streamlens.__main__ import main
from streamlens.jobs import catalogue


def test_catalogue_has_public_jobs():
    jobs = catalogue()
    assert "trending_top_k_tags" in jobs and "connected_components" in jobs
    assert not [n for n in jobs if n.startswith("_")]


def test_run_writes_result(spark, tiny, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "task_durations" in capsys.readouterr().out.split()
    out = str(tmp_path / "durations")
    from streamlens.plans import logs
    want = logs.task_durations(spark, tiny).count()
    # The runner reuses the active session and leaves it running.
    main(["run", "task_durations", tiny, out])
    assert spark.read.parquet(out).count() == want
