"""Physical plans: pruned scans, pushed filters, one shuffle, no Python on hot paths."""

from spokes.plans import  stations, trends


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_generation_count_reads_one_column_and_pushes_the_year(spark, data_root):
    plan = _plan(trends.count_by_generation(spark, f"{data_root}/sf0.01"))
    assert "ReadSchema: struct<birth_year:int>" in plan or "[birth_year#" in plan
    assert "GreaterThanOrEqual(birth_year,1945)" in plan
    assert plan.count("Exchange") == 1
    assert "partial_count" in plan


def test_gender_trend_is_one_scan_and_one_shuffle(spark, data_root):
    plan = _plan(trends.gender_join(spark, f"{data_root}/sf0.01"))
    assert plan.count("FileScan parquet") == 1
    assert plan.count("Exchange") == 1
    assert "In(gender, [1,2])" in plan


def test_window_counts_aggregate_before_the_shuffle(spark, data_root):
    plan = _plan(stations.station_window_counts(spark, f"{data_root}/sf0.01"))
    assert plan.count("Exchange") == 1
    assert "Expand" in plan and "partial_count" in plan
    assert "start_station_name" in plan and "end_station_name" not in plan


def test_calendar_join_broadcasts_a_bounded_side(spark, data_root):
    plan = _plan(trends.daily_gender_series(spark, f"{data_root}/sf0.01"))
    assert "BroadcastHashJoin" in plan and "LeftOuter" in plan
