"""Helpers shared by the writers."""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from nocturne.session import shuffle_width


def read_if_exists(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame | None:
    """The stored table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.format(fmt).options(**options).load(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


# The table of finished partitions lies inside the store; Spark's readers skip names with an underscore.
MANIFEST = "_committed"


def write_committed(rows: DataFrame, path: str, keys: Sequence[str], deal: Sequence[Column] = (),
                    overwrite: bool = False) -> None:
    """Store ``rows`` with one folder per value of ``keys``, and enter finished folders in the store's manifest.

    Folders that an earlier run has finished are skipped, or with ``overwrite`` replaced whole. What a
    stopped run left half-written is not in the manifest and is replaced as well. ``deal``
    splits large folders over several writers.
    """
    spark = rows.sparkSession
    manifest = os.path.join(path, MANIFEST)
    done = None if overwrite else read_if_exists(spark, manifest)
    if done is not None:
        rows = rows.join(done.select(*keys).distinct(), list(keys), "left_anti")
    run = uuid.uuid4().hex
    rows = rows.withColumn("run_id", F.lit(run))
    (rows.repartition(shuffle_width(spark), *keys, *deal).write.option("partitionOverwriteMode", "dynamic")
     .mode("overwrite").partitionBy(*keys).parquet(path))
    # The files of this run tell what it has written, so the rows are not computed again.
    written = read_partitioned(spark, path, rows.schema).where(F.col("run_id") == run)
    finished = written.select(*keys, "run_id").distinct()
    if done is None or not finished.isEmpty():
        finished.write.mode("append").parquet(manifest)


def read_committed(spark: SparkSession, path: str, schema: StructType | str, keys: Sequence[str]) -> DataFrame:
    """What finished runs of ``write_committed`` have stored."""
    whole = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = read_partitioned(spark, path, StructType([*whole.fields, StructField("run_id", StringType())]))
    done = spark.read.parquet(os.path.join(path, MANIFEST))
    return rows.join(done, [*keys, "run_id"], "left_semi").select(*whole.names)


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a partitioned store, listing its folders with at most one task per core.

    Spark starts one listing job per folder that has many sub-folders, sized by
    ``parallelPartitionDiscovery.parallelism`` (10,000 by default). A store with
    one folder per tile and day would otherwise spend most of its time starting
    listing tasks, so the setting is capped at the cluster's parallelism for the
    duration of the listing.
    """
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    prev = spark.conf.get(key, None)
    cap = spark.sparkContext.defaultParallelism
    spark.conf.set(key, str(min(int(prev or 10000), cap)))
    try:
        return spark.read.schema(schema).parquet(path)
    finally:
        if prev is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, prev)
