"""Streaming sources over Parquet folders, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.sources.schemas import TABLES

#: Keeps the state of streaming jobs on the executors' disks instead of in memory.
STATE_ON_DISK = {"spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}


def table_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Rows appended to ``folder`` as Parquet files matching ``glob``
    (default ``<table>.parquet``), read with the declared schema of ``table``."""
    reader = spark.readStream.schema(TABLES[table]).option("pathGlobFilter", glob or f"{table}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def trigger_options(continuous_every: str | None) -> dict:
    """``processingTime`` trigger when an interval is given, else process what is there and stop."""
    return {"processingTime": continuous_every} if continuous_every else {"availableNow": True}
