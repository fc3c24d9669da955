"""Tables that a stream adds to batch by batch, in a bounded number of folders.

Each batch is written to a folder named after the batches it holds, ``7-7`` at first. Whenever ``FAN``
folders of one size are full, they are merged into one, ``0-15`` say, so n batches leave about
``FAN * log(n)`` folders to read, and a row is rewritten as many times as there are sizes. Spark marks a
folder complete as its last step, and readers take complete folders only, the widest ones first: they
see a merge entirely or not at all. A batch that runs again finds its folder complete and adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FAN = 16
BATCH = T.StructField("batch_id", T.LongType())


class BatchTable:
    """A table of ``schema`` under ``path``; ``merge`` combines the rows of several batches when their folders merge.

    Rows carry the ``batch_id`` that wrote them. ``merge`` must give the same result in any grouping of
    neighbouring batches.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame] = lambda rows: rows, fan: int = FAN):
        self.spark, self.path, self.merge, self.fan = spark, path, merge, fan
        self.schema = T.StructType([*schema.fields, BATCH])
        self._written: set[tuple[int, int]] = set()
        self._merged: list[tuple[int, int]] = []

    def _hadoop(self, path: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _folder(self, batches: tuple[int, int]) -> str:
        return f"{self.path}/{batches[0]}-{batches[1]}"

    def folders(self) -> list[tuple[int, int]]:
        """First and last batch of each complete folder that readers take, in order."""
        files, path = self._hadoop(self.path)
        found = []
        for status in files.listStatus(path) if files.exists(path) else ():
            first, _, last = status.getPath().getName().partition("-")
            if first.isdigit() and last.isdigit() and files.exists(self._hadoop(f"{self._folder((first, last))}/_SUCCESS")[1]):
                found.append((int(first), int(last)))
        taken = []
        for first, last in sorted(found, key=lambda x: (x[0], -x[1])):
            if not taken or first > taken[-1][1]:
                taken.append((first, last))
        return taken

    def read(self) -> DataFrame:
        """All rows with their ``batch_id``; none where nothing has been written yet."""
        return self._read(self.folders())

    def _read(self, folders: list[tuple[int, int]]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self._folder, folders))

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write one batch and merge what is full. A batch that is there already stays as it is."""
        if any(first <= batch_id <= last for first, last in self.folders()):
            rows.write.format("noop").mode("overwrite").save()  # a stateful query commits its state only if all rows are computed
        else:
            self._save(rows.withColumn("batch_id", F.lit(batch_id).cast("long")), (batch_id, batch_id))
        size = self.fan
        while (batch_id + 1) % size == 0:
            self._merge(batch_id + 1 - size, batch_id)
            size *= self.fan

    def _save(self, rows: DataFrame, batches: tuple[int, int]) -> None:
        rows.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(self._folder(batches))
        self._written.add(batches)

    def _merge(self, first: int, last: int) -> None:
        parts = [x for x in self.folders() if first <= x[0] and x[1] <= last]
        if len(parts) < 2:
            return  # merged before
        self._save(self.merge(self._read(parts)), (first, last))
        # What the merge before this one replaced goes now: readers that had begun on it have had a while to end.
        for old in self._merged:
            files, path = self._hadoop(self._folder(old))
            files.delete(path, True)
            self._written.discard(old)
        self._merged = [x for x in parts if x in self._written]  # folders of an earlier run are left alone
