"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. New texts are those that a
sort-merge anti-join with it leaves over; they are appended in the same layout,
so neither the index nor its older rows are ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.llm.text import SPACES
from spokes.session import staged


def text_digest(text: Column) -> Column:
    """SHA-256 of a text whose runs of white space are single spaces; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " "), 256)


class DigestIndex:
    """A table of the texts seen so far: ``text_sha256`` and ``keep_id``, the row kept for it."""

    def __init__(self, spark: SparkSession, table: str, buckets: int | None = None):
        """``buckets`` is fixed when the table is made; by default the number of shuffle partitions."""
        self.spark, self.table = spark, table
        if not spark.catalog.tableExists(table):
            self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            self._append(spark.createDataFrame([], "text_sha256 string, keep_id long"))
        else:
            described = {r.col_name: r.data_type for r in spark.sql(f"describe extended {table}").collect()}
            self.buckets = int(described["Num Buckets"])

    def _append(self, rows: DataFrame) -> None:
        (rows.repartition(self.buckets, "text_sha256").write.mode("append").format("parquet")
         .bucketBy(self.buckets, "text_sha256").sortBy("text_sha256").saveAsTable(self.table))

    def add(self, docs: DataFrame) -> DataFrame:
        """Decide for every row of ``docs`` whether it stays, and remember the new texts.

        Returns ``doc_id``, ``keep_id``, ``group_size`` (rows with this text in
        ``docs``), ``kept`` and ``text_sha256``. Of equal texts within ``docs``
        the smallest id stays, unless the index has the text from an earlier
        call; then that earlier row stays. Null texts equal empty ones. Rows
        that repeat the kept id are all marked kept. A null id never stays while
        a row with an id has the same text. Further columns are ignored.
        """
        rows = staged(docs.select("doc_id", text_digest(F.col("text")).alias("text_sha256")), "digests")
        groups = staged(rows.groupBy("text_sha256").agg(
            F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("group_size")), "digest-groups")
        index = self.spark.table(self.table)
        self._append(groups.join(index.hint("merge"), "text_sha256", "left_anti")
                     .select("text_sha256", F.col("first_id").alias("keep_id")))
        self.spark.catalog.refreshTable(self.table)
        kept = staged(groups.join(self.spark.table(self.table).hint("merge"), "text_sha256")
                      .select("text_sha256", "keep_id", "group_size"), "digest-decisions")
        return rows.join(kept, "text_sha256").select(
            "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")

    def drop(self) -> None:
        """Delete the index."""
        self.spark.sql(f"drop table {self.table}")
