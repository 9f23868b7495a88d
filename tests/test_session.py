"""Session helpers: scratch folders below the checkpoint root, file checks."""

import os

from spokes.session import any_file_matches, checkpoint_root, path_exists, use_utc, workspace


def test_workspaces_are_fresh_and_below_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    first, second = workspace(spark, "x"), workspace(spark, "x")
    assert first != second and first.startswith(root) and second.startswith(root)


def test_file_checks(spark, scratch):
    os.makedirs(f"{scratch}/a/b")
    with open(f"{scratch}/a/b/201609-tripdata.csv", "w") as fh:
        fh.write("x\n")
    with open(f"{scratch}/a/_SUCCESS", "w") as fh:
        fh.write("")
    assert path_exists(spark, scratch) and not path_exists(spark, f"{scratch}/missing")
    assert any_file_matches(spark, scratch, "*tripdata.csv")
    assert not any_file_matches(spark, scratch, "*.zip")
    assert not any_file_matches(spark, f"{scratch}/missing", None)


def test_use_utc_pins_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    use_utc(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
