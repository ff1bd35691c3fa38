"""Session helpers: the shared checkpoint folder and scratch names below it."""

from __future__ import annotations

from farelens import session


def test_scratch_paths_live_below_the_checkpoint_folder(spark):
    root = session.checkpoint_root(spark)
    first = session.scratch_path(spark, "etapa")
    second = session.scratch_path(spark, "etapa")
    assert first.startswith(root + "/etapa-") and second.startswith(root + "/etapa-")
    assert first != second


def test_checkpoint_dir_is_set_from_the_setting(spark):
    session.ensure_checkpoint_dir(spark)
    assert spark.sparkContext.getCheckpointDir() is not None


def test_recommended_settings_turn_on_adaptive_execution():
    conf = session.RECOMMENDED_CONF
    assert conf["spark.sql.adaptive.enabled"] == "true"
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert conf["spark.ui.enabled"] == "false"
