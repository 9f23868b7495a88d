"""Trip history read straight from ZIP archives.

Spark has no ZIP codec, so unpacking is the one step done in Python: a
``mapInPandas`` task per archive yields the entries' lines in Arrow batches,
and decoding then continues in Spark expressions. Archives are listed with the
``binaryFile`` source. When the listing carries ``content`` it is unpacked
from memory; without it (the recommended form for large archives, since a
binary cell is capped at 2 GB) each task opens the archive by path through
Arrow's file systems and streams the entries, so an archive of any size is
read whole without passing through the driver.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.operators import trips as trip_ops

# Task code of this module travels with the task, not by import.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ARCHIVE_GLOB = "*.zip"
HEADER_MARK = "tripduration"
LINE_SCHEMA = "path string, entry string, line_no bigint, line string"
_BATCH_ROWS = 8192


def list_archives(spark: SparkSession, path: str, name_glob: str = ARCHIVE_GLOB,
                  with_content: bool = False) -> DataFrame:
    """Archive listing (path, modification_time, length[, content])."""
    df = spark.read.format("binaryFile").option("pathGlobFilter", name_glob).load(path)
    cols = [F.col("path"), F.col("modificationTime").alias("modification_time"), F.col("length")]
    return df.select(*cols, *([F.col("content")] if with_content else []))


def _open_archive(path: str):
    from pyarrow import fs

    # Hadoop's names for the S3 scheme, which Arrow knows as s3 only.
    path = re.sub("^s3[an]:", "s3:", path)
    if path.startswith("file:"):
        local = "/" + path[len("file:"):].lstrip("/")
        return fs.LocalFileSystem().open_input_file(local)
    filesystem, inner = fs.FileSystem.from_uri(path)
    return filesystem.open_input_file(inner)


def _entry_lines(archive: zipfile.ZipFile, path: str, only: int | None = None):
    """Yield (path, entry, line_no, line) for every line of every entry, or of the one at a position.

    Names don't tell entries apart: an archive may hold several of one name.
    """
    for info in archive.infolist() if only is None else [archive.infolist()[only]]:
        if info.is_dir():
            continue
        with archive.open(info) as raw:
            line_no = 0
            for chunk in raw:
                line_no += 1
                text = chunk.decode("utf-8", errors="replace")
                if text.endswith("\n"):
                    text = text[:-1]
                if text.endswith("\r"):
                    text = text[:-1]
                if line_no == 1 and HEADER_MARK in text:
                    continue
                yield path, info.filename, line_no, text


def _unpack(batches):
    rows = []
    for pdf in batches:
        has_content = "content" in pdf.columns
        for i in range(len(pdf)):
            path = pdf["path"].iat[i]
            if has_content:
                source = io.BytesIO(pdf["content"].iat[i])
            else:
                source = _open_archive(path)
            with zipfile.ZipFile(source) as archive:
                for row in _entry_lines(archive, path):
                    rows.append(row)
                    if len(rows) >= _BATCH_ROWS:
                        yield pd.DataFrame(rows, columns=["path", "entry", "line_no", "line"])
                        rows = []
    if rows:
        yield pd.DataFrame(rows, columns=["path", "entry", "line_no", "line"])


def _list_entries(batches):
    for pdf in batches:
        rows = []
        for path in pdf["path"]:
            with zipfile.ZipFile(_open_archive(path)) as archive:
                rows += [(path, n) for n, i in enumerate(archive.infolist()) if not i.is_dir()]
        yield pd.DataFrame(rows, columns=["path", "position"])


def _unpack_entries(batches):
    rows = []
    for pdf in batches:
        for path, position in zip(pdf["path"], pdf["position"]):
            with zipfile.ZipFile(_open_archive(path)) as archive:
                for row in _entry_lines(archive, path, only=position):
                    rows.append(row)
                    if len(rows) >= _BATCH_ROWS:
                        yield pd.DataFrame(rows, columns=["path", "entry", "line_no", "line"])
                        rows = []
    if rows:
        yield pd.DataFrame(rows, columns=["path", "entry", "line_no", "line"])


def archive_lines(archives: DataFrame) -> DataFrame:
    """Data lines of every entry of every archive, headers skipped.

    An entry's first line is a header when it contains 'tripduration'. Lines
    end at \\n or \\r\\n; the final line break ends no extra line.

    A listing that carries ``content`` is unpacked where it was read, with no
    shuffle: the binaryFile scan packs archives into partitions of at most
    ``spark.sql.files.maxPartitionBytes``, so contents never cross the network.
    A listing of paths is first expanded to its entries (read from each
    archive's central directory), and the (path, entry) rows are spread over
    the cluster, so an archive holding a large share of all trips is unpacked
    by as many tasks as it has entries.
    """
    if "content" in archives.columns:
        return archives.select("path", "content").mapInPandas(_unpack, LINE_SCHEMA)
    entries = archives.select("path").mapInPandas(_list_entries, "path string, position int")
    spread = entries.repartition("path", "position")
    return spread.mapInPandas(_unpack_entries, LINE_SCHEMA)


def zip_trips(archives: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed trips of all valid archive lines; identical lines each count."""
    return trip_ops.valid_trips(trip_ops.decode_trips(archive_lines(archives)), keep=keep)
