"""A bounded sample of labelled documents to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """``text, label`` of up to ``max_rows`` documents, half of them for each of 0 and 1.

    Which ones is settled by a hash of ``doc_id``.  Null labels are left out; of several
    labels of one document the largest counts.  At most ``max_rows`` ids are broadcast.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(
        "label IN (0, 1)").groupBy("doc_id").agg(F.max("label").alias("label"))
    order = F.xxhash64("doc_id")
    each = [known.where(F.col("label") == y).orderBy(order, "doc_id").limit(max_rows // 2) for y in (0, 1)]
    return documents.select("doc_id", "text").join(F.broadcast(each[0].union(each[1])), "doc_id").select(
        "text", "label")


def held_out(doc_id: Column) -> Column:
    """A third of all ids, by a checksum of their decimal text, to measure a classifier on."""
    return F.crc32(doc_id.cast("string")) % 3 == 1
