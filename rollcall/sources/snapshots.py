"""Writing results as new table snapshots.

Nothing is updated in place: every write goes to a folder that did not exist
before, and a table name is pointed at the new folder only after the write
has succeeded.  A failed job therefore leaves the previous snapshot intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollcall.session import scratch_path


def write_new(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet to ``path``, which must not exist yet."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_back(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    return spark.read.schema(like.schema).parquet(path)


def snapshot(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared scratch root and return it read back."""
    spark = df.sparkSession
    path = write_new(df, scratch_path(spark, name), partition_by)
    out = read_back(spark, path, df)
    return out.select(*df.columns)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Snapshot ``df`` and point the session view ``name`` at the new snapshot."""
    out = snapshot(df, name)
    out.createOrReplaceTempView(name)
    return out


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def read_if_written(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path`` with its declared schema; no rows where nothing has been written yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
