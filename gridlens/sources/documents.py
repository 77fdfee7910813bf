"""Raw JSON documents in a landing folder: one per landed file, nested as its source delivers it.

Layout: ``<folder>/<source>/file_id=<number>/part-*.txt.gz``. Each document is an
object whose ``data`` lists the records. A file covers one calendar window of one
source, so a document stays small however long the history grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.sources.payloads import read_json_payloads
from gridlens.sources.schemas import PAYLOADS

REGION_FIELDS = ["regionid", "intensity", "generationmix"]


def _record(feed: DataFrame) -> Column:
    """A payload row as a record: its columns without the file's number."""
    columns = [name for name in feed.columns if name != "file_id"]
    return F.struct(*[F.col(name).alias("from" if name == "period_from" else name) for name in columns])


def write_documents(feed_files: DataFrame, source: str, feed: DataFrame, folder: str) -> None:
    """Write one compressed document for every landed file of ``source``; a file without payload rows gets an empty list.

    Payload rows are shuffled once, by file, and stay there until they are written.
    """
    feed = feed.repartition("file_id")
    if source == "regional":
        feed = feed.groupBy("file_id", "period_from").agg(F.collect_list(F.struct(*REGION_FIELDS)).alias("regions"))
    files = feed_files.where(F.col("source") == source).select("file_id")
    records = feed.groupBy("file_id").agg(F.collect_list(_record(feed)).alias("data"))
    # A missing list must be told from a missing file, so it is written as an empty one.
    data = F.coalesce("data", F.array())
    # Whole documents are too large to broadcast.
    documents = files.hint("merge").join(records, "file_id", "left").select("file_id", F.to_json(F.struct(data.alias("data"))))
    documents.write.partitionBy("file_id").option("compression", "gzip").text(f"{folder}/{source}")


def read_documents(spark: SparkSession, folder: str, source: str, file_ids: list[int] | None = None) -> DataFrame:
    """The records in the documents of ``source``, in the columns of its feed table.

    With ``file_ids`` only those files are parsed. A document that isn't JSON or
    doesn't fit the declared schema fails the job, and the error names its path.
    Undeclared fields are ignored; a missing field reads as NULL.
    """
    parsed = read_json_payloads(spark, f"{folder}/{source}", f"{PAYLOADS[source]}, _corrupt_record string")
    number = F.regexp_extract("file_path", "/file_id=([0-9]+)/", 1).cast("bigint")
    if file_ids is not None:
        parsed = parsed.where(number.isin(file_ids))
    unreadable = F.raise_error(F.concat(F.lit("unreadable document: "), F.col("file_path")))
    readable = F.col("doc").isNotNull() & F.col("doc._corrupt_record").isNull()
    rows = parsed.select(number.alias("file_id"), F.inline(F.when(readable, F.col("doc.data")).otherwise(unreadable)))
    if source == "regional":
        rows = rows.select("file_id", "from", F.inline("regions"))
    return rows.withColumnRenamed("from", "period_from")
