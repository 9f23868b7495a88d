"""Landed trip CSV files, read as raw lines without each file's first one.

The text source reads the lines, in subfolders too, and large files in several
tasks. The part of a file that begins at its first byte holds the first line,
which is dropped whatever it says, be it a header or blank. A header repeated
further down stays a line and is rejected later by the decoder, as are blank
lines. Files are selected by name with ``pathGlobFilter``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.operators import trips as trip_ops
from spokes.schemas import TRIP_COLUMNS
from spokes.session import any_file_matches
from spokes.sinks.quarantine import stage_outcomes

TRIP_FILE_GLOB = "*tripdata.csv"
_LINES = "file_path string, file_name string, line string"


def _choice(name_glob: str | None) -> dict[str, str]:
    return {"recursiveFileLookup": "true"} | ({"pathGlobFilter": name_glob} if name_glob else {})


def _without_first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the row at which each file's first part begins. A part's rows follow each other."""
    before = None
    for batch in batches:
        if not batch.num_rows:
            continue
        paths = batch["file_path"]
        changed = pc.not_equal(paths[1:], paths[:-1]).to_numpy(zero_copy_only=False)
        begins = np.r_[paths[0].as_py() != before, changed] & (batch["start"].to_numpy() == 0)
        before = paths[-1].as_py()
        yield batch.select(["file_path", "file_name", "line"]).filter(pa.array(~begins))


def _lines(reader, path: str | list[str], name_glob: str | None) -> DataFrame:
    rows = reader.options(**_choice(name_glob)).text(path).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("line"), F.col("_metadata.file_block_start").alias("start"))
    return rows.mapInArrow(_without_first_lines, _LINES)


def read_trip_lines(spark: SparkSession, path: str | list[str], name_glob: str | None = TRIP_FILE_GLOB) -> DataFrame:
    """(file_path, file_name, line) for every line of the matching files but the first.

    Raises ``FileNotFoundError`` when no file name below a folder matches; a list
    is taken for files known to exist.
    """
    if isinstance(path, str) and not any_file_matches(spark, path, name_glob):
        raise FileNotFoundError(f"no file matching {name_glob!r} under {path}")
    return _lines(spark.read, path, name_glob)


def new_trip_files(spark: SparkSession, path: str, loaded: DataFrame,
                   name_glob: str | None = TRIP_FILE_GLOB) -> list[str]:
    """The matching files whose ``file_path`` is not in ``loaded``, as paths to read."""
    listing = spark.read.format("binaryFile").options(**_choice(name_glob)).load(path).select(
        "path", F.col("_metadata.file_path").alias("file_path"))
    # Spark takes paths for patterns, so characters with a meaning there are escaped.
    literal = F.regexp_replace("path", r"([\\{}\[\]*?])", r"\\$1")
    return [r[0] for r in listing.join(loaded, "file_path", "left_anti").select(literal).collect()]


def stream_trip_lines(spark: SparkSession, path: str, files_per_trigger: int | None = 1,
                      name_glob: str | None = TRIP_FILE_GLOB) -> DataFrame:
    """The same lines as a stream; each file arrives whole and once."""
    reader = spark.readStream
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return _lines(reader, path, name_glob)


def scan_trips(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed trips of the valid lines; rejects give no row."""
    return trip_ops.valid_trips(trip_ops.decode_trips(lines), keep=keep, columns=TRIP_COLUMNS)


def read_trip_csv(spark: SparkSession, path: str, name_glob: str | None = TRIP_FILE_GLOB,
                  staging: str | None = None) -> DataFrame:
    """Typed trips from a folder of landed trip CSV files.

    With ``staging``, the files are decoded once into that folder split by
    outcome (its reject side, with file, line and reason, is the quarantine)
    and the trips are read from it; without, the scan stays lazy.
    """
    lines = read_trip_lines(spark, path, name_glob)
    if staging:
        trips, _ = stage_outcomes(trip_ops.decode_trips(lines), staging,
                                  reject_keep=("file_name", "line"))
        return trips
    return scan_trips(lines)
