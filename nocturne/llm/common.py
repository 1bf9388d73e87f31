"""What the text operators share: the word pattern, scratch tables, prefix sums."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nocturne.session import remove_scratch, scratch_path, shared_dir
from nocturne.sources.tables import read_table

# A word is a run of anything but a space and the control characters tab to
# carriage return. bytes.split() without arguments cuts at the same six bytes.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"
# The column by which an operator's verdicts find their rows again.
ROW = "_row"


def documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The given columns of every row of the documents table."""
    return read_table(spark, tables_dir, "documents").select(*columns)


def tidy_session(spark: SparkSession) -> SparkSession:
    """A session of the same application whose jobs delete their shuffle files when they end.

    For operators that run several large jobs in a row. The caller's session
    stays as it is; its settings are taken over.
    """
    shared_dir(spark)
    own = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            own.conf.set(name, value)
    own.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    return own


def in_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """``df`` as a DataFrame of another session of the same application."""
    name = f"shared_{uuid.uuid4().hex}"
    df.createGlobalTempView(name)
    try:
        return spark.table(f"global_temp.{name}")
    finally:
        spark.catalog.dropGlobalTempView(name)


# Folders that stored() has written inside each open temporary_tables() block.
_written: list[list[str]] = []


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Later steps start from the files, so a lost executor costs a re-read and
    not the steps before, and a table used twice is computed once.
    """
    path = scratch_path(df.sparkSession, name)
    if _written:
        _written[-1].append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete, at the end of the block, the tables that ``stored`` has written inside it."""
    _written.append([])
    try:
        yield
    finally:
        for path in _written.pop():
            remove_scratch(spark, path)


def running_total(df: DataFrame, value: str, block: Column, order: Sequence[Column], within: Sequence[str] = (),
                  name: str = "running") -> DataFrame:
    """Add the running sum of ``value`` in ``order``, in parallel within each group of ``within``.

    ``block`` must not decrease along ``order``. The sums of the blocks are
    added up first, one row per block; each block then needs only its own rows,
    so the largest group is spread over as many tasks as it has blocks. Rows of
    a group whose ``within`` columns are null form a group of their own.
    """
    keys = list(within)
    df = df.withColumn("_block", block)
    sums = df.groupBy(*keys, "_block").agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("_block").alias("_of"),
                          F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    same = F.col("_block") == F.col("_of")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_{k}"))
    own = Window.partitionBy(*keys, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (df.join(offsets, same)
            .withColumn(name, F.col("_before") + F.sum(value).over(own))
            .drop("_block", "_of", "_before", *[f"_{k}" for k in keys]))


def with_row_keys(docs: DataFrame, from_files: bool = False) -> DataFrame:
    """Each row of ``docs`` as the struct ``doc``, with a key ROW that tells all rows apart.

    Rows may lack an id or share one. With ``from_files`` the caller states that ``docs`` was
    read straight from Parquet files: a row's file and place then are its key, and nothing is written.
    Otherwise the rows are stored with a number each. The result belongs to a session that tidies up.
    """
    own = tidy_session(docs.sparkSession)
    row = F.struct("*").alias("doc")
    if from_files:
        try:
            return in_session(docs.select(row, F.struct("_metadata.file_path", "_metadata.row_index").alias(ROW)), own)
        except AnalysisException:
            pass  # Not from files after all.
    return stored(in_session(docs.select(row, F.monotonically_increasing_id().alias(ROW)), own), "keyed-rows")


def fields(keyed: DataFrame, *names: str) -> DataFrame:
    """ROW and the named columns of the rows of ``with_row_keys``."""
    return keyed.select(ROW, *[F.col("doc")[name].alias(name) for name in names])


def keep_rows(keyed: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``with_row_keys`` whose ROW is in ``kept``, as they were."""
    return keyed.join(kept.select(ROW), ROW, "left_semi").select("doc.*")
