"""spokes: bike-share analytics on Spark.

Batch and Structured Streaming jobs over trip history (CSV files, ZIP
archives, message topics) and station-availability feeds (JSON snapshots):
ridership trends by rider generation and by day and gender, busy stations in
event-time sliding windows, and low-availability alerts delivered to a search
index.

Every transformation is a plain ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so the same code serves batch reads and streams.
"""

from spokes.session import build_session, workspace

__all__ = ["build_session", "workspace"]
