"""The command line runs the batch jobs end to end."""

from __future__ import annotations

import os

import pytest

from atmguard.__main__ import main
from atmguard.session import SCALE_CONF


@pytest.fixture
def restored_conf(spark):
    # The command applies the scale settings to the session; put the test session back.
    saved = {key: spark.conf.get(key, None) for key in SCALE_CONF}
    yield
    for key, value in saved.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def test_alerts_and_feed_job_commands(spark, data_root, work_dir, restored_conf):
    base = os.path.join(data_root, "sf0.001")
    main(["alerts", "--tables", base, "--out", os.path.join(work_dir, "alerts")])
    main(["feed-job", "--tables", base, "--out", os.path.join(work_dir, "job")])
    alerts = spark.read.parquet(os.path.join(work_dir, "alerts"))
    assert alerts.count() > 0
    job_alerts = spark.read.parquet(os.path.join(work_dir, "job", "alerts")).count()
    assert spark.read.text(os.path.join(work_dir, "job", "alert_log")).count() == job_alerts


def test_explain_prints_the_plan_without_running(spark, data_root, capsys, restored_conf):
    main(["explain", "--tables", os.path.join(data_root, "sf0.001"), "--job", "pairs"])
    out = capsys.readouterr().out
    assert "Physical Plan" in out and "_bucket" in out


def test_stream_command_reads_and_writes_topics(monkeypatch, spark):
    from argparse import Namespace

    from atmguard import __main__ as cli

    asked = {}
    monkeypatch.setattr(cli.detector, "read_topic_stream", lambda _, servers, topic, **more: asked.update(servers=servers, topic=topic, **more))
    args = Namespace(topic="withdrawals", servers="broker:9092", alert_topic="alerts", max_per_batch=1000, landing=None)
    cli.message_stream(spark, args)
    assert asked == {"servers": "broker:9092", "topic": "withdrawals", "max_offsets_per_trigger": 1000}
    assert cli.alert_topic_options(args) == {"kafka.bootstrap.servers": "broker:9092", "topic": "alerts"}


def test_stream_command_needs_servers_for_topics():
    with pytest.raises(SystemExit):
        main(["stream", "--topic", "withdrawals", "--out", "unused"])
