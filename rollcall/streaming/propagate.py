"""Streaming insert propagation and retention.

Pay rows stream in from a feed.  Each accepted insert also adds a bare
demographics row; an insert is rejected when its employee_id already exists
in demographics or was added by an earlier insert, where "earlier" means
earlier ``inserted_at`` order, not arrival order.

Rows present when the job starts are never propagated.  Their ids are loaded
into Spark's state store once, with the first batch; later batches look up
only the ids they hold, and never scan the starting table.  The state also has
the accepted insert of each new employee_id, so a late row with an earlier
``inserted_at`` still wins, and the row it displaces is rejected then.  Each
micro-batch writes what it decided, with the reason of each rejection; a
replayed batch adds nothing.  The tables are read as the starting rows plus
the latest accepted row per id.

Retention runs on the same stream: the starting demographics are purged once
(the purged snapshot is kept, so a restart does not bring rows back) and each
micro-batch applies the rule to the rows that it adds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle, TimerValues

from rollcall.plans.maintenance import (
    DEM_COLS,
    INSERT_ORDER,
    REASON_EARLIER,
    REASON_EXISTS,
    SAL_COLS,
    bare_demographics,
    purge,
)
from rollcall.session import scratch_path, settings
from rollcall.sources import tables
from rollcall.sources.schemas import EMPLOYEE_DEMOGRAPHICS, SALARY_FEED
from rollcall.sources.batches import BatchTable
from rollcall.sources.snapshots import path_exists
from rollcall.streaming.sources import STATE_ON_DISK, table_stream, trigger_options

NUMBERS = {"salary", "dept_id"}
REASON = T.StructField("reason", T.StringType())
# Decisions pass through Python as text, which keeps large numbers and timestamps exact.
INSERT_TEXT = T.StructType([T.StructField(c, T.StringType()) for c in INSERT_ORDER])
DECISION_TEXT = T.StructType([T.StructField("employee_id", T.StringType()), *INSERT_TEXT.fields, REASON])
DECISIONS = T.StructType([*SALARY_FEED.fields, REASON, T.StructField("accepted", T.BooleanType())])
Decision = Row(*DECISION_TEXT.fieldNames())
# An id is known from the start, or has an accepted insert.
STATE = T.StructType([T.StructField("known", T.BooleanType()), *INSERT_TEXT.fields])


@dataclass(frozen=True)
class FeedLayout:
    """Folders of one propagation job under its root."""

    root: str

    @property
    def base_demographics(self) -> str:
        return f"{self.root}/base/employee_demographics"

    @property
    def purged_demographics(self) -> str:
        return f"{self.root}/base/employee_demographics_purged"

    @property
    def base_salary(self) -> str:
        return f"{self.root}/base/employee_salary"

    @property
    def decisions(self) -> str:
        return f"{self.root}/decisions"

    @property
    def added_demographics(self) -> str:
        return f"{self.root}/added_demographics"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoints/inserts"


def snapshot_base(spark: SparkSession, base_dir: str, layout: FeedLayout, purge_age: int | None = None) -> None:
    """Freeze the starting tables once; a restarted job keeps the first snapshot.

    Key clashes are always checked against the starting demographics as they
    were; with ``purge_age`` the purged starting rows are written once as well.
    """
    if not path_exists(spark, f"{layout.base_demographics}/_SUCCESS"):
        tables.demographics(spark, base_dir).write.mode("overwrite").parquet(layout.base_demographics)
    if purge_age is not None and not path_exists(spark, f"{layout.purged_demographics}/_SUCCESS"):
        base = spark.read.schema(EMPLOYEE_DEMOGRAPHICS).parquet(layout.base_demographics)
        purge(base, purge_age).write.mode("overwrite").parquet(layout.purged_demographics)
    if not path_exists(spark, f"{layout.base_salary}/_SUCCESS"):
        tables.salaries(spark, base_dir).write.mode("overwrite").parquet(layout.base_salary)


def _applied_before(row: tuple) -> tuple:
    """Sort key of an insert given as text in ``INSERT_ORDER``: NULL first, numbers by value, text by code point."""
    return tuple(
        (value is not None, int(value or 0) if column in NUMBERS else value or "")
        for column, value in zip(INSERT_ORDER, row)
    )


class InsertDecider(StatefulProcessor):
    """Decides the inserts of one employee_id at a time."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("decided", STATE)

    def handleInitialState(self, key: tuple, initialState: Row, timerValues: TimerValues) -> None:
        self.state.update((True, *[None] * len(INSERT_ORDER)))

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: TimerValues) -> Iterator[Row]:
        found = self.state.get()
        known, before = (found[0], tuple(found[1:])) if found else (False, None)
        inserts = [tuple(row[c] for c in INSERT_ORDER) for row in rows]
        if not known:
            accepted, *inserts = sorted(inserts if before is None else [before, *inserts], key=_applied_before)
            if accepted != before:
                self.state.update((False, *accepted))
                yield Decision(*key, *accepted, None)
        for insert in inserts:
            yield Decision(*key, *insert, REASON_EXISTS if known else REASON_EARLIER)

    def close(self) -> None:
        pass


def decisions(spark: SparkSession, layout: FeedLayout) -> BatchTable:
    return BatchTable(spark, layout.decisions, DECISIONS)


def _latest(added: DataFrame) -> DataFrame:
    """The last row that batches added for each employee_id."""
    return added.groupBy("employee_id").agg(F.max_by(F.struct(*DEM_COLS, "batch_id"), "batch_id").alias("row")).select("row.*")


def added_demographics(spark: SparkSession, layout: FeedLayout) -> BatchTable:
    return BatchTable(spark, layout.added_demographics, EMPLOYEE_DEMOGRAPHICS, merge=_latest)


def start_propagation(
    spark: SparkSession,
    feed_folder: str,
    layout: FeedLayout,
    feed_glob: str = "salary_feed.parquet",
    every: str | None = None,
    max_files_per_trigger: int | None = None,
    purge_age: int | None = None,
) -> StreamingQuery:
    """Start the job; with ``purge_age`` each batch also applies the retention rule to the rows it adds."""
    known = spark.read.schema(EMPLOYEE_DEMOGRAPHICS).parquet(layout.base_demographics).select(F.col("employee_id").cast("string"))
    decided = (
        table_stream(spark, feed_folder, "salary_feed", feed_glob, max_files_per_trigger)
        .select(*[F.col(c).cast("string") for c in SALARY_FEED.fieldNames()])
        .groupBy("employee_id")
        .transformWithState(InsertDecider(), DECISION_TEXT, "Update", "None", known.distinct().groupBy("employee_id"))
        .select(*[F.col(f.name).cast(f.dataType) for f in SALARY_FEED.fields], "reason", F.col("reason").isNull().alias("accepted"))
    )
    written, added = decisions(spark, layout), added_demographics(spark, layout)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        written.write(batch, batch_id)
        rows = bare_demographics(written.read().where((F.col("batch_id") == batch_id) & F.col("accepted")))
        added.write(purge(rows, purge_age) if purge_age is not None else rows, batch_id)

    with settings(spark, STATE_ON_DISK):
        return (
            decided.writeStream.outputMode("update")
            .foreachBatch(write_batch)
            .option("checkpointLocation", layout.checkpoint)
            .trigger(**trigger_options(every))
            .start()
        )


def accepted_inserts(spark: SparkSession, layout: FeedLayout) -> DataFrame:
    """The accepted insert of each new employee_id: the first applied of all that batches accepted."""
    written = decisions(spark, layout).read().where("accepted")
    best = written.groupBy("employee_id").agg(F.min(F.struct(*INSERT_ORDER)).alias("first"))
    return best.select("employee_id", "first.*").select(*SALARY_FEED.fieldNames())


def rejected_inserts(spark: SparkSession, layout: FeedLayout) -> DataFrame:
    """Every rejected insert with its reason."""
    return decisions(spark, layout).read().where("NOT accepted").drop("accepted", "batch_id")


def current_demographics(spark: SparkSession, layout: FeedLayout, purged: bool = False) -> DataFrame:
    """Starting rows, or what the purge left of them, and the latest row of each employee_id added since."""
    base = spark.read.schema(EMPLOYEE_DEMOGRAPHICS).parquet(layout.purged_demographics if purged else layout.base_demographics)
    return base.select(*DEM_COLS).unionByName(_latest(added_demographics(spark, layout).read()).select(*DEM_COLS))


def current_salary(spark: SparkSession, layout: FeedLayout) -> DataFrame:
    base = spark.read.parquet(layout.base_salary).select(*SAL_COLS)
    return base.unionByName(accepted_inserts(spark, layout).select(*SAL_COLS))


def _run(spark: SparkSession, base_dir: str, name: str, purge_age: int | None) -> DataFrame:
    layout = FeedLayout(scratch_path(spark, name))
    snapshot_base(spark, base_dir, layout, purge_age)
    start_propagation(spark, base_dir, layout, purge_age=purge_age).awaitTermination()
    return current_demographics(spark, layout, purged=purge_age is not None)


def insert_propagate_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Propagate the whole feed of ``base_dir`` through the stream; returns demographics."""
    return _run(spark, base_dir, "insert_propagate_stream", None)


def retention_purge_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purge once at start, then propagate the feed and purge what each batch adds; returns demographics.

    In production the stream runs with ``every='30 seconds'``; here it
    processes what is available and stops.
    """
    return _run(spark, base_dir, "retention_purge_stream", 60)
