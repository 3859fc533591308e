"""The shared folder: taken from the session, new per run."""

from __future__ import annotations

from atmguard.session import SCALE_CONF, apply_scale_conf, checkpoint_root, run_folder


def test_run_folders_are_new_and_below_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    first, second = run_folder(spark, "job"), run_folder(spark, "job")
    assert first != second
    assert first.startswith(root) and second.startswith(root)


def test_scale_conf_can_be_applied_and_restored(spark):
    saved = {key: spark.conf.get(key, None) for key in SCALE_CONF}
    try:
        apply_scale_conf(spark, input_bytes=2**40)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "12289"
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.initialPartitionNum")
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
