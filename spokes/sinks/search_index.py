"""Alert documents into a search index, in bulk requests, upserted by id.

Every document carries an id (station id and time) and a sort key. Before
sending, a run keeps one document per id (the greatest sort key), and each
bulk action uses the first sort-key element as an external version, so a
rerun, a retried task or an out-of-order micro-batch never leaves a stale or
duplicate document: the index converges to the latest document per id.

Without a reachable index the same bulk request bodies (newline-delimited
JSON, at most ``bulk_size`` documents each) are written as text files to a
folder; :meth:`AlertIndex.content` reads them back with the same rule.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokes.operators.stations import DOC_FIELDS
from spokes.session import path_exists

# Task code of this module travels with the task, not by import.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

INDEX = "station-alerts"
BULK_SIZE = 10
SOURCE_SCHEMA = T.StructType(
    [T.StructField("doc_id", T.StringType())]
    + [T.StructField(f, T.StringType()) for f in DOC_FIELDS]
    + [T.StructField("sort_key", T.ArrayType(T.LongType()))])


def _as_long(c: Column, kind: T.DataType) -> Column:
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(c)
    return c.cast("bigint")


def latest_documents(docs: DataFrame, order: Sequence[str]) -> DataFrame:
    """One document per doc_id with its sort key (the ``order`` columns)."""
    kinds = {f.name: f.dataType for f in docs.schema.fields}
    key = F.array(*[_as_long(F.col(o), kinds[o]) for o in order])
    best = F.max_by(F.struct(*[F.col(f) for f in DOC_FIELDS]), key)
    return (docs.groupBy("doc_id").agg(best.alias("_doc"), F.max(key).alias("sort_key"))
            .select("doc_id", *[F.col("_doc")[f].alias(f) for f in DOC_FIELDS], "sort_key"))


def _post(endpoint: str, body: str, timeout: float) -> None:
    import urllib.request

    req = urllib.request.Request(endpoint.rstrip("/") + "/_bulk", data=body.encode("utf-8"),
                                 headers={"Content-Type": "application/x-ndjson"}, method="POST")
    with urllib.request.urlopen(req, timeout=timeout) as resp:
        reply = json.loads(resp.read().decode("utf-8") or "{}")
    if reply.get("errors"):
        failed = [i for i in reply.get("items", [])
                  if next(iter(i.values()), {}).get("status", 200) >= 300
                  and next(iter(i.values()), {}).get("status") != 409]
        if failed:
            raise RuntimeError(f"bulk request failed for {len(failed)} documents: {failed[:3]}")


def reachable(endpoint: str, timeout: float = 3.0) -> bool:
    """Whether the index answers at all (any HTTP reply counts)."""
    import urllib.error
    import urllib.request

    try:
        with urllib.request.urlopen(endpoint, timeout=timeout):
            return True
    except urllib.error.HTTPError:
        return True
    except (OSError, ValueError):
        return False


class AlertIndex:
    """A search index of alert documents, or its bulk files when offline.

    With both ``endpoint`` and ``folder``, documents go to the index when it
    answers and to bulk files in ``folder`` when it does not. ``doc_type`` is for
    old servers that want a type with every document; current ones refuse it.
    """

    def __init__(self, endpoint: str | None = None, folder: str | None = None,
                 index: str = INDEX, doc_type: str | None = None,
                 bulk_size: int = BULK_SIZE, timeout: float = 30.0):
        if not endpoint and not folder:
            raise ValueError("give an index endpoint or a folder for bulk files")
        self.endpoint, self.folder = endpoint, folder
        self.index, self.doc_type = index, doc_type
        self.bulk_size, self.timeout = bulk_size, timeout

    def _action(self) -> Column:
        meta = [F.lit(self.index).alias("_index")]
        if self.doc_type:
            meta.append(F.lit(self.doc_type).alias("_type"))
        meta += [F.col("doc_id").alias("_id"), F.col("sort_key")[0].alias("version"),
                 F.lit("external_gte").alias("version_type")]
        return F.to_json(F.struct(F.struct(*meta).alias("index")))

    def _source(self) -> Column:
        return F.to_json(F.struct("doc_id", *DOC_FIELDS, "sort_key"), {"ignoreNullFields": "false"})

    def bulk_requests(self, latest: DataFrame) -> DataFrame:
        """Bulk request bodies, each of at most ``bulk_size`` documents.

        Documents are numbered within their partition and cut into runs of
        ``bulk_size``; each group is bounded by that size.
        """
        pairs = latest.select(
            F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().alias("seq"),
            F.concat_ws("\n", self._action(), self._source()).alias("pair"))
        request = F.floor((F.col("seq") - F.shiftleft(F.col("part").cast("bigint"), 33))
                          / F.lit(self.bulk_size))
        return (pairs.groupBy("part", request.alias("request"))
                .agg(F.concat_ws("\n", F.collect_list("pair")).alias("body"),
                     F.count(F.lit(1)).alias("docs")))

    def upsert(self, docs: DataFrame, order: Sequence[str]) -> None:
        """Index ``docs`` (doc_id + document fields + ``order`` columns)."""
        requests = self.bulk_requests(latest_documents(docs, order))
        if self.endpoint and (not self.folder or reachable(self.endpoint)):
            endpoint, timeout = self.endpoint, self.timeout

            def send(rows):
                for row in rows:
                    _post(endpoint, row.body + "\n", timeout)

            requests.select("body").foreachPartition(send)
            return
        requests.select("body").write.mode("append").text(self.folder)

    def content(self, spark: SparkSession) -> DataFrame:
        """What the index holds: the latest document per doc_id (folder mode)."""
        if not self.folder:
            raise ValueError("content() reads the bulk files of a folder-backed index")
        if not path_exists(spark, self.folder):
            return spark.createDataFrame([], SOURCE_SCHEMA).drop("sort_key")
        sources = (spark.read.schema(SOURCE_SCHEMA).json(self.folder)
                   .where(F.col("doc_id").isNotNull()))
        best = F.max_by(F.struct(*[F.col(f) for f in DOC_FIELDS]), F.col("sort_key"))
        return (sources.groupBy("doc_id").agg(best.alias("_doc"))
                .select("doc_id", *[F.col("_doc")[f].alias(f) for f in DOC_FIELDS]))
