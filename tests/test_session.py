"""Scratch folders come from the session's checkpoint setting."""

from tillwise.session import CLUSTER_SETTINGS, checkpoint_root, scratch_path


def test_scratch_paths_live_under_the_checkpoint_root_and_are_unique(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getConf().get("spark.checkpoint.dir").rstrip("/")
    a, b = scratch_path(spark, "warehouse"), scratch_path(spark, "warehouse")
    assert a != b and a.startswith(root + "/warehouse-") and b.startswith(root + "/warehouse-")


def test_cluster_settings_leave_room_for_adaptive_coalescing():
    assert int(CLUSTER_SETTINGS["spark.sql.shuffle.partitions"]) >= 10_000
    assert CLUSTER_SETTINGS["spark.sql.adaptive.coalescePartitions.parallelismFirst"] == "false"
