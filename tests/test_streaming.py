"""Streaming jobs equal their batch forms across micro-batches, restarts and replays."""

import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql import types as T
from reference import normalized

from rollcall.plans import cleaning, maintenance, reports
from rollcall.sources import tables
from rollcall.sources.batches import BatchTable
from rollcall.sources.schemas import LAYOFFS
from rollcall.streaming import layoffs as layoffs_stream
from rollcall.streaming import propagate


def split_into_files(src: str, folder: str, prefix: str, parts: int, sort_by: str | None = None, reverse=False):
    table = pq.read_table(src)
    if sort_by:
        table = table.sort_by([(sort_by, "descending" if reverse else "ascending")])
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = f"{folder}/{prefix}-{i:02d}.parquet"
        pq.write_table(table.slice(i * step, step), name)
        names.append(name)
    return names


def stage_files(names, live: str, upto: int):
    os.makedirs(live, exist_ok=True)
    for name in names[:upto]:
        target = f"{live}/{os.path.basename(name)}"
        if not os.path.exists(target):
            os.link(name, target)


def drop_last_commit(checkpoint: str):
    commits = sorted(glob.glob(f"{checkpoint}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = f"{os.path.dirname(last)}/.{os.path.basename(last)}.crc"
    if os.path.exists(crc):
        os.remove(crc)


def test_incremental_clean_over_batches_restart_and_replay(spark, data_root, scratch):
    base = f"{data_root}/sf0.001"
    files = split_into_files(f"{base}/layoffs.parquet", f"{scratch}/src", "layoffs", 4)
    live = f"{scratch}/live"
    layout = layoffs_stream.LayoffsLayout(f"{scratch}/job")

    stage_files(files, live, 2)
    layoffs_stream.start(spark, live, layout, glob="layoffs-*.parquet", max_files_per_trigger=1).awaitTermination()
    stage_files(files, live, 4)  # restart with more rows arriving
    layoffs_stream.start(spark, live, layout, glob="layoffs-*.parquet", max_files_per_trigger=1).awaitTermination()
    drop_last_commit(layout.checkpoint)  # the last batch runs again
    layoffs_stream.start(spark, live, layout, glob="layoffs-*.parquet", max_files_per_trigger=1).awaitTermination()

    expected = cleaning.cleaned(spark, base)
    assert normalized(layoffs_stream.cleaned_table(spark, layout).collect()) == normalized(expected.collect())
    expected_report = reports.rolling_total(expected)
    assert normalized(layoffs_stream.rolling_report(spark, layout).collect()) == normalized(expected_report.collect())


def test_incremental_clean_with_equal_spellings_and_batches_without_results(spark, scratch):
    # Reports made up for the test: a first batch whose rows all lack both measures, an empty file, then copies that differ in spelling.
    def report(company, industry, total, date="3/6/2022"):
        return (company, "Oslo", industry, total, None, date, "Seed", "Norway", 5)

    batches = [
        [report("Møller", "Retail", None)],
        [],
        [report("Møller", None, 7), report(None, None, 1, None)],
        [report("Moller", None, 7), report("Łódź", "Food", 2, "4/1/2022"), report(None, None, 1, None)],
        [report("Lodz", "food", 2, "4/1/2022"), report("Acme", "", 3, "2/1/2022")],
    ]
    layout = layoffs_stream.LayoffsLayout(f"{scratch}/job")
    for number, rows in enumerate(batches):
        spark.createDataFrame(rows, LAYOFFS).coalesce(1).write.parquet(f"{scratch}/live/{number}")
        layoffs_stream.start(spark, f"{scratch}/live/*", layout, glob="*.parquet").awaitTermination()
        expected = cleaning.clean_layoffs(spark.createDataFrame(sum(batches[: number + 1], []), LAYOFFS))
        assert normalized(layoffs_stream.cleaned_table(spark, layout).collect()) == normalized(expected.collect())
        report_rows = [tuple(r) for r in layoffs_stream.rolling_report(spark, layout).collect()]
        assert report_rows == [tuple(r) for r in reports.rolling_total(expected).collect()]
    assert report_rows == [("2022-02", 3, 3), ("2022-03", 7, 10), ("2022-04", 2, 12)]


def test_a_batch_cleans_no_rows_of_the_past(spark, scratch):
    # Reports made up for the test: one company with all rows so far, then a few more of it.
    def batch(first, n):
        rows = [("Acme", "Oslo", None, i, None, "3/6/2022", "Seed", "Norway", 5) for i in range(first, first + n)]
        spark.createDataFrame(rows, LAYOFFS).coalesce(1).write.parquet(f"{scratch}/live/{first}")
        query = layoffs_stream.start(spark, f"{scratch}/live/*", layout, glob="*.parquet")
        query.awaitTermination()
        return sum(p["stateOperators"][0]["numRowsUpdated"] for p in query.recentProgress)

    layout = layoffs_stream.LayoffsLayout(f"{scratch}/job")
    assert batch(0, 3000) == 3000
    assert batch(2995, 10) == 10
    last = layoffs_stream.survivors(spark, layout).read().where("batch_id > 0")
    assert last.count() == 10 and last.where("is_new").count() == 5
    assert layoffs_stream.cleaned_table(spark, layout).count() == 3005


def test_insert_stream_decides_by_insert_time_not_arrival(spark, data_root, scratch):
    base = f"{data_root}/sf0.01"
    # Newest inserts first: every later file holds rows that are older.
    files = split_into_files(f"{base}/salary_feed.parquet", f"{scratch}/src", "feed", 3, "inserted_at", reverse=True)
    live = f"{scratch}/live"
    layout = propagate.FeedLayout(f"{scratch}/job")
    propagate.snapshot_base(spark, base, layout)

    stage_files(files, live, 1)
    propagate.start_propagation(spark, live, layout, feed_glob="feed-*.parquet", max_files_per_trigger=1).awaitTermination()
    # The starting ids were loaded with the first batch: what later stands in their folder is never looked at.
    spark.createDataFrame(tables.salary_feed(spark, base).select("employee_id").collect()).write.mode("append").parquet(layout.base_demographics)
    stage_files(files, live, 3)
    propagate.start_propagation(spark, live, layout, feed_glob="feed-*.parquet", max_files_per_trigger=1).awaitTermination()
    drop_last_commit(layout.checkpoint)
    propagate.start_propagation(spark, live, layout, feed_glob="feed-*.parquet", max_files_per_trigger=1).awaitTermination()

    batch = maintenance.propagate_inserts(
        tables.salaries(spark, base), tables.demographics(spark, base), tables.salary_feed(spark, base)
    )
    got = propagate._latest(propagate.added_demographics(spark, layout).read()).select(*maintenance.DEM_COLS)
    assert normalized(tables.demographics(spark, base).unionByName(got).collect()) == normalized(batch.demographics.collect())
    assert normalized(propagate.current_salary(spark, layout).collect()) == normalized(batch.salary.collect())
    rejected = propagate.rejected_inserts(spark, layout)
    assert normalized(rejected.collect()) == normalized(batch.rejected.select(*rejected.columns).collect())
    assert {r.reason for r in rejected.select("reason").distinct().collect()} == {maintenance.REASON_EXISTS, maintenance.REASON_EARLIER}


def test_timed_retention_purges_at_each_batch_and_after_a_restart(spark, small, scratch):
    files = split_into_files(f"{small}/salary_feed.parquet", f"{scratch}/src", "feed", 3)
    live = f"{scratch}/live"
    layout = propagate.FeedLayout(f"{scratch}/job")
    propagate.snapshot_base(spark, small, layout, purge_age=60)
    for upto in ([1, 2], [3]):  # two timed batches, then a restart
        stage_files(files, live, upto[0])
        query = propagate.start_propagation(spark, live, layout, "feed-*.parquet", every="1 second", purge_age=60)
        for n in upto:
            stage_files(files, live, n)
            query.processAllAvailable()
        query.stop()
    assert propagate.added_demographics(spark, layout).folders()[-1][1] >= 2
    inserted = maintenance.propagate_inserts(
        tables.salaries(spark, small), tables.demographics(spark, small), tables.salary_feed(spark, small)
    )
    got = propagate.current_demographics(spark, layout, purged=True)
    assert normalized(got.collect()) == normalized(maintenance.purge(inserted.demographics).collect())


def test_batch_table_merges_replays_and_keeps_few_folders(spark, scratch):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("value", T.StringType())])
    latest = lambda rows: rows.groupBy("id").agg(F.max_by(F.struct("value", "batch_id"), "batch_id").alias("row")).select("id", "row.*")
    table = BatchTable(spark, f"{scratch}/table", schema, merge=latest, fan=3)
    assert table.read().count() == 0
    expected = {}
    for n in range(30):
        rows = {n % 7: f"v{n}", 100 + n: "new"}
        table.write(spark.createDataFrame(list(rows.items()), schema).coalesce(1), n)
        expected |= rows
        if n in (8, 26, 28):  # runs again after its folders have merged
            BatchTable(spark, f"{scratch}/table", schema, merge=latest, fan=3).write(spark.createDataFrame([(1, "replayed")], schema), n)
        if n % 4 == 0:
            assert {r["id"]: r["value"] for r in latest(table.read()).collect()} == expected
    assert table.folders() == [(0, 26), (27, 29)]
    assert len(os.listdir(f"{scratch}/table")) < 12
    os.remove(f"{scratch}/table/27-29/_SUCCESS")  # as if the merge had been cut off
    assert table.folders() == [(0, 26), (27, 27), (28, 28), (29, 29)]
    assert {r["id"]: r["value"] for r in latest(table.read()).collect()} == expected


def test_retention_stream_keeps_new_rows_and_purges_old(spark, data_root):
    base = f"{data_root}/sf0.001"
    out = propagate.retention_purge_stream_job(spark, base)
    assert out.where("age >= 60").count() == 0
    batch = maintenance.purge(
        maintenance.propagate_inserts(
            tables.salaries(spark, base), tables.demographics(spark, base), tables.salary_feed(spark, base)
        ).demographics
    )
    assert normalized(out.collect()) == normalized(batch.collect())
