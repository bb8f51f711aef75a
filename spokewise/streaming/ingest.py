"""The rental load as a resumable Structured Streaming query.

Arriving rental files land in a folder, one Parquet file per delivery.  A
file-source stream reads them a few files per micro-batch
(``maxFilesPerTrigger``), oldest first by arrival (modification) time, with the
declared schema, and ``foreachBatch`` validates and loads each file whole, the
files of a micro-batch in batch_id order:

* exact copies inside the file count once;
* the file is rejected on any rule violation: required columns, text length,
  references to bikes, statuses, stations and payments, an id shared by two
  different rows of the file, or an id already stored (in the base rental table
  or loaded by an earlier micro-batch);
* an accepted file's rows are appended with missing audit times set to the run's
  single ``now``.

Exactly once: the stream's checkpoint records which files each micro-batch
took and which batches finished.  A micro-batch that stopped half way is rerun
with the same epoch id and the same files, and every write of a micro-batch goes
to a folder named by its epoch id with mode ``overwrite``, so a rerun replaces
its own partial output instead of adding to it.  The stored-id check ignores
the current epoch's own folder for the same reason.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokewise.functions.audit import as_timestamp
from spokewise.plans.load import ingest_histories
from spokewise.schema import HISTORIES, HISTORY_BATCH

REPORT_SCHEMA = "batch_id bigint, accepted boolean, rows_added bigint, epoch bigint"
EPOCH_DIR = "epoch={:012d}"


def _loaded_parts(spark: SparkSession, target: str, epoch: int) -> DataFrame:
    """Rows loaded by earlier micro-batches (every epoch folder except ``epoch``)."""
    parts = (spark.read.schema(HISTORIES).option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").parquet(target)
             .withColumn("__file", F.col("_metadata.file_path")))
    return parts.where(~F.col("__file").contains("/" + EPOCH_DIR.format(epoch) + "/")).drop("__file")


def make_batch_loader(stored: dict[str, DataFrame], target: str, report: str, now: dt.datetime):
    """The ``foreachBatch`` function that validates and loads the files of one micro-batch.

    The files are decided together, in batch_id order, by the same set-based
    loader as the batch job; ids loaded by earlier micro-batches count as stored.
    """
    stamp = as_timestamp(now)

    def load_files(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        known = stored["histories"].select("id").unionByName(
            _loaded_parts(spark, target, epoch).select("id"))
        outcome = ingest_histories(batch, known, stored["bikes"], stored["bike_status"], stored["stations"],
                                   stored["payments"], stamp,
                                   target_path=f"{target}/{EPOCH_DIR.format(epoch)}", mode="overwrite")
        (outcome.withColumn("epoch", F.lit(epoch).cast("bigint")).coalesce(1)
         .write.mode("overwrite").parquet(f"{report}/{EPOCH_DIR.format(epoch)}"))

    return load_files


def start_history_stream(spark: SparkSession, landing: str, stored: dict[str, DataFrame], target: str,
                         report: str, checkpoint: str, now: dt.datetime,
                         available_now: bool = True, files_per_batch: int = 8) -> StreamingQuery:
    """Start the load stream over ``landing``; up to ``files_per_batch`` files per micro-batch, oldest first.

    ``stored`` holds the base histories, bikes, bike_status, stations and payments
    tables.  Loaded rows go to ``target`` and per-file outcomes to ``report``,
    each in one folder per micro-batch.
    """
    spark.createDataFrame([], HISTORIES).write.mode("ignore").parquet(f"{target}/{EPOCH_DIR.format(0)}-init")
    source = (spark.readStream.schema(HISTORY_BATCH).option("maxFilesPerTrigger", files_per_batch)
              .option("pathGlobFilter", "*.parquet").parquet(landing))
    writer = (source.writeStream.foreachBatch(make_batch_loader(stored, target, report, now))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_report(spark: SparkSession, report: str) -> DataFrame:
    """One row per loaded file: (batch_id, accepted, rows_added)."""
    return (spark.read.schema(REPORT_SCHEMA).option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet").parquet(report)
            .select("batch_id", "accepted", "rows_added"))


def current_histories(stored: DataFrame, target: str) -> DataFrame:
    """The whole rental table: the stored rows and those the stream has added."""
    return stored.unionByName(read_loaded(stored.sparkSession, target))


def read_loaded(spark: SparkSession, target: str) -> DataFrame:
    """Every rental row the stream has appended."""
    return (spark.read.schema(HISTORIES).option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet").parquet(target))
