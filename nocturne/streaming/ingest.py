"""Streaming ingest of decoded pixels into a cell-day table.

Decoded granules arrive as Parquet files in arrival order, late rows and
second granule versions included. Each micro-batch keeps, per cell and day,
the row of the smallest granule path it saw and writes that to its own folder
``batch_id=<n>`` of the table; readers reduce across batches the same way
(merge on read), so the table equals "smallest granule per cell and day over
everything that has arrived", whatever the arrival order.

Writes are idempotent per batch id: a batch replayed after a failure overwrites
its own folder with the same rows, and the checkpoint resumes from the last
committed offsets, so a restart ends with the same table, without loss or
duplicates. ``compact`` folds the batch folders into one snapshot when they
grow many.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from nocturne.operators.observations import CELL, FLAG_COLUMNS, PATH_PARTITION_BYTES, by_cell, first_version
from nocturne.session import data_width, shuffle_width

KEY = ("gx", "gy", "date")
ROW = ("granule", "tile_id") + FLAG_COLUMNS
OUTPUT = ("gx", "gy", "date", "granule", "tile_id", "dn", "quality_flag", "cloud_mask", "snow_flag")
# Bytes of the table's files for each partition that reads it. The files are sorted by cell and day, so they
# hold several times as many rows to the byte as the ones that arrive.
TABLE_PARTITION_BYTES = PATH_PARTITION_BYTES // 4


def batch_by_cell(batch: DataFrame) -> DataFrame:
    """Hash the rows of a micro-batch by cell, over as many partitions as its size needs.

    The partitions of a small batch may still be merged, so that it does not leave many small files.
    """
    width = data_width(batch, PATH_PARTITION_BYTES)
    return batch.repartition(width, *CELL) if width > shuffle_width(batch.sparkSession) else batch.repartition(*CELL)


def _upsert(table_dir: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        best = first_version(batch_by_cell(batch), keep=ROW, partition=False)
        best.write.mode("overwrite").parquet(os.path.join(table_dir, f"batch_id={batch_id}"))

    return write_batch


def start_stream(spark: SparkSession, source_dir: str, write_batch: Callable[[DataFrame, int], None], checkpoint_dir: str,
                 files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Hand the decoded pixels that arrive in ``source_dir`` to ``write_batch``, with the number of their batch.

    Files are taken oldest first, ``files_per_batch`` per micro-batch. With
    ``available_now`` the query stops once everything present has been
    processed (a scheduled incremental run); otherwise it keeps running.
    """
    schema = spark.read.option("recursiveFileLookup", "true").parquet(source_dir).schema
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(source_dir)
        .select(*KEY, *ROW)
    )
    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_ingest(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                 files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream from ``source_dir`` into ``table_dir``; see ``start_stream``."""
    return start_stream(spark, source_dir, _upsert(table_dir), checkpoint_dir, files_per_batch, available_now)


def read_observation_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The cell-day table: for each (gx, gy, date) the row of the smallest granule path."""
    batches = spark.read.parquet(table_dir).drop("batch_id")
    return first_version(by_cell(batches, TABLE_PARTITION_BYTES), keep=ROW, partition=False).select(*OUTPUT)


def compact(spark: SparkSession, table_dir: str, snapshot_dir: str) -> DataFrame:
    """Fold all batch folders into one snapshot, partitioned by cell for later joins."""
    table = read_observation_table(spark, table_dir)
    table.write.parquet(snapshot_dir)
    return spark.read.parquet(snapshot_dir)
