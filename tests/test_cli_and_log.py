"""The command line and the monitoring reports over the pipeline's own refresh log."""

from __future__ import annotations

from conftest import data_dir
from golden import frames
from marketlake import __main__ as cli
from marketlake.operators import monitoring
from marketlake.plans import pipeline, refresh_log


def test_cli_lists_and_runs_jobs(spark, capsys):
    assert "seller_scorecards" in cli.available_jobs()
    assert cli.main(["--list"]) == 0
    assert "revenue_by_state" in capsys.readouterr().out
    assert cli.main(["refresh_health", data_dir("sf0.001"), "--rows", "3"]) == 0
    assert "target_lag" in capsys.readouterr().out


def test_monitoring_reads_the_real_log(spark, scratch):
    pipeline.load_tables(frames(spark), scratch, batch_id=0)
    pipeline.refresh_pipeline(spark, scratch)
    pipeline.refresh_pipeline(spark, scratch)
    history = refresh_log.history(spark, scratch)
    latest = {r["name"]: r for r in monitoring.latest_refresh(history).collect()}
    assert len(latest) == 5
    assert {r["refresh_action"] for r in latest.values()} == {"NO_DATA"}
    assert all(r["duration_seconds"] >= 0 for r in latest.values())
    assert monitoring.last_refreshes(history, 3).count() == 3
