"""Reading corpus tables and cutting lineage through written tables."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from crawlmap.session import scratch_path

#: Folder of each table that ``staged`` wrote in this run.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the corpus folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later jobs then start from files that every executor can read, so a lost executor
    costs only its running tasks.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def drop_staged(*tables: DataFrame) -> None:
    """Delete tables that ``staged`` returned, once all that is read from them has been written."""
    for table in tables:
        spark, folder = table.sparkSession, _FOLDERS.pop(table)
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
