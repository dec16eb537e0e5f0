"""Durable Parquet tables that jobs write into idempotently.

* :class:`AppendOnceTable` — rows keyed by a log position or id; a batch
  appends only keys the table does not hold yet, so a replayed micro-batch
  or a repeated landed row never adds a second row.
* :class:`VersionedTable` — one row per key (a device, a minute, an alert) in
  hashed buckets.  An update writes the buckets that it changes and a new
  version, which names the files of all buckets; a replayed update changes
  nothing.  Readers take the newest version.
* :class:`DailyTable` — rows keyed by a log position, in files by day.  A batch adds
  files with its new rows, and compaction merges small files, so that the table
  stays quick to read after weeks of small batches.

All rely only on Parquet writes and the job-commit marker, so they work on
any file system Spark writes to.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heartflow.session import run_folder

BUCKET = "_bucket"
# Enough for tables of about ten million devices.
BUCKETS = 8
# Files of this size are not merged any further.
FILE_BYTES = 128 << 20


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


class AppendOnceTable:
    """Append rows whose ``keys`` are not in the table yet."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], partition_by: Sequence[str] = ()):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.partition_by = list(partition_by)

    def read(self, schema: T.StructType | str) -> DataFrame:
        """The table, empty if nothing was written yet.  The schema is given,
        since a first write that died leaves a folder without one."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path)

    def _existing_keys(self, batch: DataFrame) -> DataFrame:
        existing = self.read(batch.schema).select(*self.keys)
        if self.keys == ["partition", "offset"]:
            # Min/max statistics skip files outside the batch's range of offsets.
            low, high = batch.agg(F.min("offset"), F.max("offset")).first()
            existing = existing.where(F.col("offset").between(low, high))
        return existing

    def insert_new(self, batch: DataFrame) -> DataFrame:
        """Append the batch's rows with new keys; returns them (lazily)."""
        rows = batch.distinct()
        if path_exists(self.spark, self.path):
            rows = rows.join(self._existing_keys(rows), on=self.keys, how="left_anti")
        writer = rows.write.mode("append")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(self.path)
        return rows


class Versions:
    """Rows in Parquet files under ``path``, with a list of files for each version.

    ``versions/<n>.json`` lists the files of version ``n`` by bucket; rows lie in
    ``data``, in folders that are written once.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self._known: dict[int, dict] = {}
        self._made: set[str] = set()  # files and folders written by this object

    def versions(self) -> list[int]:
        fs, folder = _fs(self.spark, f"{self.path}/versions")
        if not fs.exists(folder):
            return []
        names = [status.getPath().getName() for status in fs.listStatus(folder)]
        return sorted(int(name.removesuffix(".json")) for name in names if name.endswith(".json") and not name.startswith("."))

    def version(self, number: int) -> dict:
        """``schema`` and ``files``: for each bucket its files, as path below the
        table, with their bytes."""
        if number not in self._known:
            self._known[number] = json.loads(self.spark.read.text(f"{self.path}/versions/{number}.json", wholetext=True).first()[0])
        return self._known[number]

    def _rows(self, number: int, buckets: set[str] | None = None) -> DataFrame:
        content = self.version(number)
        files = [f"{self.path}/{name}" for b, own in content["files"].items() if buckets is None or b in buckets for name, _ in own]
        schema = T.StructType.fromJson(content["schema"])
        return self.spark.read.schema(schema).parquet(*files) if files else self.spark.createDataFrame([], schema)

    def read(self, number: int | None = None, buckets: set[str] | None = None) -> DataFrame | None:
        """A version, or the newest; None before the first update.  ``buckets``
        limits what is read."""
        if number is None:
            number = max(self.versions(), default=None)
        return None if number is None else self._rows(number, buckets)

    def _files(self, folder: str) -> list[tuple[str, int]]:
        fs, path = _fs(self.spark, f"{self.path}/{folder}")
        if not fs.exists(path):
            return []
        self._made.add(folder)
        return [(f"{folder}/{s.getPath().getName()}", s.getLen()) for s in fs.listStatus(path) if s.getPath().getName().endswith(".parquet")]

    def _publish(self, number: int, content: dict) -> int:
        """The version appears whole or not at all, as its file is renamed."""
        name = f"versions/{number}.json"
        fs, path = _fs(self.spark, f"{self.path}/{name}")
        draft = path.getParent().suffix(f"/.{uuid.uuid4().hex}")
        out = fs.create(draft, False)
        out.write(bytearray(json.dumps(content).encode()))
        out.close()
        if fs.exists(path) or not fs.rename(draft, path):
            raise RuntimeError(f"{path}: another writer has updated the table")
        self._made.add(name)
        self._known[number] = content
        return number

    def sizes(self) -> DataFrame:
        """For each ``version`` its ``rows``, the ``bytes`` of its files, and
        ``own_bytes``, those of files that no other version needs."""
        every = [(n, name, size) for n in self.versions() for own in self.version(n)["files"].values() for name, size in own]
        listed = self.spark.createDataFrame(every, "version int, file string, bytes long")
        if not every:
            return listed.select("version", F.col("bytes").alias("rows"), "bytes", F.col("bytes").alias("own_bytes"))
        found = self.spark.read.schema("_none int").parquet(*sorted({f"{self.path}/{name}" for _, name, _ in every}))
        name = F.regexp_extract("_metadata.file_path", r"(data/[0-9a-f]+/[^/]+/[^/]+)$", 1)
        counts = found.groupBy(name.alias("file")).agg(F.count(F.lit(1)).alias("n"))
        alone = F.count(F.lit(1)).over(Window.partitionBy("file")) == 1
        return (
            listed.withColumn("own", F.when(alone, F.col("bytes")).otherwise(0))
            .join(counts, "file")
            .groupBy("version")
            .agg(F.sum("n").alias("rows"), F.sum("bytes").alias("bytes"), F.sum("own").alias("own_bytes"))
        )

    def expire(self, keep: int = 3) -> list[int]:
        """Removes all but the newest ``keep`` versions, and the files that no
        remaining one needs; returns the versions removed.

        Only what this object has written is removed.  Versions go before their
        files, so an interrupted removal leaves the others whole and can be run
        again.
        """
        every = self.versions()
        gone = [n for n in every[: max(0, len(every) - keep)] if f"versions/{n}.json" in self._made]
        for n in gone:
            self._remove(f"versions/{n}.json")
            self._known.pop(n, None)
        needed = {name.rsplit("/", 1)[0] for n in every if n not in gone for own in self.version(n)["files"].values() for name, _ in own}
        for folder in [m for m in self._made if m.startswith("data/") and m not in needed]:
            self._remove(folder)
        return gone

    def _remove(self, made: str) -> None:
        fs, path = _fs(self.spark, f"{self.path}/{made}")
        fs.delete(path, True)
        self._made.discard(made)


class VersionedTable(Versions):
    """A table with one row per key.  A key has no nulls.  ``buckets`` is fixed by the
    first update: with enough of them, a bucket stays within about 128 MB."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], buckets: int = BUCKETS):
        super().__init__(spark, path, keys)
        self.buckets = buckets

    def upsert(self, batch: DataFrame, newer_by: Sequence[str] = ()) -> int | None:
        """Adds the rows of ``batch``, one for each key, in place of those with
        their keys; with ``newer_by``, only where these columns are greater.
        Returns the new version, or None if nothing changed."""
        last = max(self.versions(), default=None)
        files = self.version(last)["files"] if last is not None else {str(b): [] for b in range(self.buckets)}
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(len(files))).cast("string").alias(BUCKET)
        row = F.struct(*batch.columns)
        batch = batch.persist()
        try:
            touched = {r[0] for r in batch.select(bucket).distinct().collect()}
            if not touched:
                return None
            both = batch.select(bucket, *self.keys, row.alias("_new"), F.lit(None).cast(batch.schema).alias("_old"))
            if last is not None:
                before = self._rows(last, touched)
                both = both.unionByName(before.select(bucket, *self.keys, F.lit(None).cast(batch.schema).alias("_new"), row.alias("_old")))
            # One shuffle serves the merge and the files, one for each bucket.
            pairs = both.repartition(BUCKET).groupBy(BUCKET, *self.keys)
            pairs = pairs.agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("_new", "_old")])
            order = [F.struct(*[F.col(side)[c].alias(c) for c in newer_by or self.keys]) for side in ("_new", "_old")]
            wins = order[0] > order[1] if newer_by else F.lit(True)
            taken = F.col("_old").isNull() | F.coalesce(wins & ~F.col("_new").eqNullSafe(F.col("_old")) & F.col("_new").isNotNull(), F.lit(False))
            changes = Observation()
            merged = pairs.withColumn("_taken", taken).observe(changes, F.collect_set(F.when(F.col("_taken"), F.col(BUCKET))).alias("buckets"))
            content = merged.select(BUCKET, F.when(F.col("_taken"), F.col("_new")).otherwise(F.col("_old")).alias("_row")).select(BUCKET, "_row.*")
            folder = f"data/{uuid.uuid4().hex}"
            content.write.partitionBy(BUCKET).parquet(f"{self.path}/{folder}")
        finally:
            batch.unpersist()
        changed = set(changes.get["buckets"])
        written = {b: self._files(f"{folder}/{BUCKET}={b}") for b in touched}
        for b in touched - changed:
            self._remove(f"{folder}/{BUCKET}={b}")
        if not changed:
            return None
        files = files | {b: written[b] for b in changed}
        return self._publish(0 if last is None else last + 1, {"schema": batch.schema.jsonValue(), "files": files})


class DailyTable(Versions):
    """A table of log records, each kept once, in buckets by day."""

    def insert_new(self, batch: DataFrame, day: str) -> int | None:
        """Adds the rows whose keys the table doesn't hold yet.  The column ``day``
        (not null, the same for all rows of a key) chooses the bucket and isn't kept.
        Returns the new version, or None if nothing is new."""
        last = max(self.versions(), default=None)
        files = dict(self.version(last)["files"]) if last is not None else {}
        rows = batch.withColumn(BUCKET, F.col(day).cast("string")).drop(day).distinct().persist()
        folder = f"data/{uuid.uuid4().hex}"
        try:
            found = rows.agg(F.collect_set(BUCKET), F.min(self.keys[-1]), F.max(self.keys[-1])).first()
            days, *span = found
            if not days:
                return None
            new = rows
            if set(days) & files.keys():
                # Min/max statistics skip files outside the batch's range of the last key.
                held = self._rows(last, set(days)).where(F.col(self.keys[-1]).between(*span))
                new = rows.join(held.select(*self.keys), self.keys, "left_anti")
            # The rows of a day meet, and large days are split: else each task would
            # write a small file for every day.
            new.hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(f"{self.path}/{folder}")
        finally:
            rows.unpersist()
        written = {d: own for d in days if (own := self._files(f"{folder}/{BUCKET}={d}"))}
        if not written:
            return None
        files |= {d: [*files.get(d, []), *own] for d, own in written.items()}
        return self._publish(0 if last is None else last + 1, {"schema": batch.drop(day).schema.jsonValue(), "files": files})

    def compact(self, size: int = FILE_BYTES) -> int | None:
        """Merges files smaller than ``size`` bytes, until no day has more than one
        file beyond those that its bytes fill.  Larger files stay as they are.
        Returns the new version, or None if no day had too many files."""
        last = max(self.versions(), default=None)
        if last is None:
            return None
        content = self.version(last)
        files, schema = dict(content["files"]), T.StructType.fromJson(content["schema"])
        while crowded := [d for d, own in files.items() if len(own) > 1 + sum(n for _, n in own) // size]:
            small = {d: [(name, n) for name, n in files[d] if n < size] for d in crowded}
            parts = {d: max(1, sum(n for _, n in own) // size) for d, own in small.items()}
            rows = self.spark.read.schema(schema).parquet(*[f"{self.path}/{name}" for own in small.values() for name, _ in own])
            of_day = F.create_map(*[F.lit(x) for pair in parts.items() for x in pair])
            rows = rows.withColumn(BUCKET, F.regexp_extract("_metadata.file_path", f"{BUCKET}=([^/]+)/", 1))
            rows = rows.repartition(BUCKET, F.pmod(F.xxhash64(*self.keys), of_day[F.col(BUCKET)]))
            folder = f"data/{uuid.uuid4().hex}"
            rows.sortWithinPartitions(BUCKET, *self.keys[::-1]).write.partitionBy(BUCKET).parquet(f"{self.path}/{folder}")
            for d in crowded:
                files[d] = [f for f in files[d] if f[1] >= size] + self._files(f"{folder}/{BUCKET}={d}")
        if files == content["files"]:
            return None
        return self._publish(last + 1, {"schema": content["schema"], "files": files})

    def days(self) -> DataFrame:
        """``day``, ``rows`` and ``files`` of the newest version."""
        last = max(self.versions(), default=None)
        if last is None:
            return self.spark.createDataFrame([], "day date, rows long, files long")
        name = F.col("_metadata.file_path")
        counts = self._rows(last).groupBy(name.alias("file")).agg(F.count(F.lit(1)).alias("n"))
        day = F.to_date(F.regexp_extract("file", f"{BUCKET}=([^/]+)/", 1)).alias("day")
        return counts.groupBy(day).agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("files"))


def stored(df: DataFrame, kind: str, by: str | None = None) -> DataFrame:
    """The frame written once to a new folder of the cluster's shared storage and
    read back, so that later steps start from these files.  With ``by``, each value of
    that column has its own files, and a step that needs one value reads only these."""
    path = run_folder(df.sparkSession, kind)
    if by is None:
        df.write.parquet(path)
    else:
        df.hint("rebalance", by).write.partitionBy(by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
