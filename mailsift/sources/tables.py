"""Reading the input tables.

A table named ``name`` lives at ``<tables_dir>/<name>.parquet``, either as a
single Parquet file or as a folder of Parquet files. Batch reads go through
``spark.read.parquet`` so Catalyst prunes columns and pushes filters into the
scan. Streaming reads use the file source; a single-file table is read from
its parent folder with a file-name filter, because the file source only lists
folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch scan of one table."""
    return spark.read.parquet(table_path(tables_dir, name))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_table_stream(spark: SparkSession, tables_dir: str, name: str,
                      schema: StructType | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming scan of one table: each new Parquet file is new input."""
    path = table_path(tables_dir, name)
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.format("parquet").schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_dir(spark, path):
        return reader.load(path)
    parent, file_name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", file_name).load(parent)
