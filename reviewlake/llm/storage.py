"""Intermediate tables in the shared folder, and rows that carry their caller's columns along."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake.workspace import run_folder

#: The folders written in this process and not released yet, by the table that reads them.
_WRITTEN: dict[int, str] = {}
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder and read back.

    Several readers then share one computation, lineage ends here, and a lost executor costs no
    more than the tasks it was running.
    """
    spark = df.sparkSession
    path, before = run_folder(spark, job), spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")  # the shuffle files of a finished write serve nobody
    try:
        df.write.parquet(path)
    finally:
        spark.conf.unset(_CLEANUP) if before is None else spark.conf.set(_CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    _WRITTEN[id(table)] = path
    return table


@contextmanager
def small_batches(spark: SparkSession, rows: int = 2000) -> Iterator[None]:
    """Python tasks that run meanwhile get so many rows at a time, which bounds what texts take on both sides."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def released(*tables: DataFrame) -> None:
    """Delete the files of tables that ``stored`` wrote, once nothing reads them any more."""
    for table in tables:
        path = _WRITTEN.pop(id(table))
        spark = table.sparkSession
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def with_results(df: DataFrame, row: str, results: dict[str, Column]) -> DataFrame:
    """The fields of struct column ``row``, followed by ``results``.

    A field named like a result gives way to it, so a table that already has such a column works.
    """
    taken = {name.lower() for name in results}
    fields = [f.name for f in df.schema[row].dataType.fields if f.name.lower() not in taken]
    return df.select(*[F.col(row)[name].alias(name) for name in fields],
                     *[column.alias(name) for name, column in results.items()])


def numbered(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``df`` with ``name``, each row's place in ``order``, from 1, over all tasks.

    A range-partitioned sort is written once; the places follow from the row counts of the
    partitions before. Only one row per partition meets in the small window.
    """
    rows = stored(df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("_id", 33)  # the id holds the partition above bit 33, the row within it below
    before = rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n")).select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_before"))
    return rows.withColumn("_part", part).join(F.broadcast(before), "_part").withColumn(
        name, F.col("_before") + F.col("_id") - F.shiftleft(F.col("_part"), 33) + 1,
    ).drop("_id", "_part", "_before")
