"""Streaming maintenance of the cleaned layoffs table and the monthly rolling report.

Raw layoff reports stream in.  A copy may arrive batches after its original,
a NULL industry may be filled by a donor that arrives later, and a late row
can change a month that was already reported; the results must equal a batch
run over everything received, however the rows were split.

Spark's state store keeps the binary-smallest row of each group of copies, under
a 128-bit hash that is equal for texts which compare equal.  A micro-batch looks
up only the groups it brings, standardises the rows that are new or have
become their group's smallest, and appends them to the cleaned table.  Nothing
received before is cleaned again, whether a company has ten rows or a tenth of all.
Readers take the last row of each group, fill missing industries from the
company's other rows and leave out rows without measures.

Copies share their date and headcount, so a month's total changes only by groups
that are new: each batch adds their sums, and the report is a running total over
one row per month.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rollcall.functions.text import blank_to_null
from rollcall.operators.duplicates import COPY_KEY, copy_key
from rollcall.operators.grouping import running_total
from rollcall.operators.mutations import backfill, drop_empty, update_column
from rollcall.plans.cleaning import MEASURES, standardize
from rollcall.session import COLLATED_HASHES, scratch_path, settings
from rollcall.sources.batches import BatchTable
from rollcall.sources.schemas import CLEAN_LAYOFFS, LAYOFF_COLUMNS
from rollcall.streaming.sources import STATE_ON_DISK, table_stream, trigger_options

SURVIVORS = T.StructType([*(T.StructField(k, T.LongType()) for k in COPY_KEY), T.StructField("is_new", T.BooleanType()), *CLEAN_LAYOFFS.fields])
MONTHLY = T.StructType([T.StructField("month", T.StringType()), T.StructField("total_off", T.LongType())])
REPORT = T.StructType([*MONTHLY.fields, T.StructField("rolling_total", T.LongType())])


@dataclass(frozen=True)
class LayoffsLayout:
    """Folders of one job under its root."""

    root: str

    @property
    def survivors(self) -> str:
        return f"{self.root}/survivors"

    @property
    def monthly(self) -> str:
        return f"{self.root}/monthly"

    @property
    def report(self) -> str:
        return f"{self.root}/report"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoints/layoffs"


def _last_of_each(rows: DataFrame) -> DataFrame:
    columns = [c for c in rows.columns if c not in COPY_KEY]
    return rows.groupBy(*COPY_KEY).agg(F.max_by(F.struct(*columns), "batch_id").alias("row")).select(*COPY_KEY, "row.*")


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy("month").agg(F.sum("total_off").alias("total_off"), F.max("batch_id").alias("batch_id"))


def _of_last_batch(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("batch_id") == F.lit(rows.agg(F.max("batch_id")).first()[0]))


def survivors(spark: SparkSession, layout: LayoffsLayout) -> BatchTable:
    return BatchTable(spark, layout.survivors, SURVIVORS, merge=_last_of_each)


def monthly(spark: SparkSession, layout: LayoffsLayout) -> BatchTable:
    return BatchTable(spark, layout.monthly, MONTHLY, merge=_summed)


def reports(spark: SparkSession, layout: LayoffsLayout) -> BatchTable:
    return BatchTable(spark, layout.report, REPORT, merge=_of_last_batch)


def smallest_copies(rows: DataFrame) -> DataFrame:
    """The smallest row of each group of copies, with the times when the group's first and last row arrived."""
    keyed = rows.select(*copy_key(rows), F.struct(*LAYOFF_COLUMNS).alias("row"), F.current_timestamp().alias("arrived"))
    return keyed.groupBy(*COPY_KEY).agg(F.min("row").alias("row"), F.min("arrived").alias("first"), F.max("arrived").alias("last"))


def start(
    spark: SparkSession,
    folder: str,
    layout: LayoffsLayout,
    glob: str = "layoffs.parquet",
    every: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the job; a date that does not parse fails the batch that brings it, before anything is written."""
    cleaned, by_month, written = (table(spark, layout) for table in (survivors, monthly, reports))

    def process_batch(changed: DataFrame, batch_id: int) -> None:
        rows = standardize(changed.select(*COPY_KEY, (F.col("first") == F.col("last")).alias("is_new"), "row.*"))
        cleaned.write(update_column(rows, "industry", blank_to_null("industry")), batch_id)
        new = drop_empty(cleaned.read().where((F.col("batch_id") == batch_id) & F.col("is_new") & F.col("date").isNotNull()), MEASURES)
        by_month.write(new.groupBy(F.date_format("date", "yyyy-MM").alias("month")).agg(F.sum("total_laid_off").alias("total_off")), batch_id)
        total = _summed(by_month.read()).select("month", "total_off")
        written.write(running_total(total, "month", "total_off", "rolling_total").coalesce(1), batch_id)

    with settings(spark, STATE_ON_DISK | COLLATED_HASHES):
        return (
            smallest_copies(table_stream(spark, folder, "layoffs", glob, max_files_per_trigger))
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", layout.checkpoint)
            .trigger(**trigger_options(every))
            .start()
        )


def cleaned_table(spark: SparkSession, layout: LayoffsLayout) -> DataFrame:
    """The cleaned table as of the latest batch."""
    rows = _last_of_each(survivors(spark, layout).read()).select(*LAYOFF_COLUMNS)
    return drop_empty(backfill(rows, "industry", ["company"]), MEASURES)


def rolling_report(spark: SparkSession, layout: LayoffsLayout) -> DataFrame:
    """The report that the latest batch wrote."""
    return _of_last_batch(reports(spark, layout).read()).select(*REPORT.fieldNames()).orderBy("month")


def _run(spark: SparkSession, base_dir: str, name: str) -> LayoffsLayout:
    layout = LayoffsLayout(scratch_path(spark, name))
    start(spark, base_dir, layout).awaitTermination()
    return layout


def incremental_clean_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the raw layoffs of ``base_dir`` through the job; returns the cleaned table."""
    return cleaned_table(spark, _run(spark, base_dir, "layoffs_incremental_clean"))


def rolling_total_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the raw layoffs of ``base_dir`` through the job; returns the rolling report."""
    return rolling_report(spark, _run(spark, base_dir, "layoffs_rolling_total_stream"))
