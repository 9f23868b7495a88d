"""Stations over time: how often and how long each one ran short of bikes.

Readings of one station with equal times are one snapshot of it. Whatever the
readings repeat is put together before anything else, so a station has at most
one row a snapshot from then on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokes.functions import times
from spokes.operators.stations import LOW_BIKES


def is_low(below: int = LOW_BIKES) -> Column:
    """Fewer than ``below`` bikes at a station that is not for tests; no count is 0."""
    return (F.coalesce(F.col("available_bikes"), F.lit(0)) < below) & ~F.coalesce(F.col("test_station"), F.lit(False))


def alert_history(readings: DataFrame, below: int = LOW_BIKES) -> DataFrame:
    """``id``, ``day`` and ``alerts``: the snapshots of a day in which the station was low."""
    low = readings.where(is_low(below)).select("id", "execution_time").distinct()
    return low.groupBy("id", times.utc_date(F.col("execution_time")).alias("day")).agg(F.count(F.lit(1)).alias("alerts"))


def _joined_runs(runs: DataFrame, *within: str) -> DataFrame:
    """Put neighbouring runs with the same ``low`` together, in the order of ``first`` and inside ``within``."""
    in_order = Window.partitionBy(*within).orderBy("first")
    changes = F.coalesce(F.col("low") != F.lag("low").over(in_order), F.lit(True)).cast("int")
    return runs.withColumn("changes", changes).withColumn("run", F.sum("changes").over(in_order)).groupBy(*within, "run").agg(
        F.any_value("low").alias("low"), F.min("first").alias("first"), F.max("last").alias("last"), F.sum("snapshots").alias("snapshots"))


def low_bike_periods(readings: DataFrame, below: int = LOW_BIKES) -> DataFrame:
    """Each longest run of a station's successive low snapshots, and when the station recovered.

    Times without a reading neither end a period nor lengthen it. Runs are found
    within each station's day first; what is left of a day, a few rows, is then
    joined over the days. So no task orders a station's whole history.
    """
    snapshots = readings.groupBy("id", "execution_time").agg(F.bool_or(is_low(below)).alias("low")).select(
        "id", times.utc_date(F.col("execution_time")).alias("day"), "low", F.col("execution_time").alias("first"),
        F.col("execution_time").alias("last"), F.lit(1).cast("long").alias("snapshots"))
    runs = _joined_runs(_joined_runs(snapshots, "id", "day").drop("run"), "id")
    following = F.lead("first").over(Window.partitionBy("id").orderBy("first"))
    return runs.withColumn("recovered_at", following).where("low").select(
        "id", F.col("first").alias("first_low"), F.col("last").alias("last_low"), "snapshots", "recovered_at")
