"""Warehouse layout, load ledger and committed reads.

Tables are Parquet directories under one root:

    <root>/bronze/yellow_taxi_raw/_source_file=<file>/part-*.parquet
    <root>/silver/yellow_taxi_cleaned/_source_file=<file>/part-*.parquet
    <root>/<bronze or silver table>_replaced/load_id=<n>/_source_file=<file>/part-*.parquet
    <root>/gold/<table>/load_id=<n>/part-*.parquet   (one folder per refresh)
    <root>/<bronze or silver table>_merged/merge=<k>/load_id=<n>/_source_file=<file>/part-*.parquet
    <root>/gold/<table>_merged/merge=<k>/load_id=<n>/part-*.parquet
    <root>/_ledger/part-*.parquet
    <root>/_upkeep/part-*.parquet

Bronze and silver are partitioned by source file, so a month's load is a
dynamic partition overwrite that never touches other months, and a month read
prunes to one directory. The ledger is an append-only table with one row per
commit; it is the source of truth. A partition without a ledger row is a
crashed attempt: readers never see it and the retry overwrites it. A corrected
delivery is written beside the first copy and takes over with its ledger row, so
earlier versions stay readable. So is a file that comes back after its load was undone: a ledger
row `restore to <n>` takes a table back to an earlier version, and the undone ones stay readable.

Upkeep (`meterlake.plans.maintenance`) adds no versions. Its own log names the copies that now lie
in fewer files, and the versions that can no longer be read.

The ledger holds one row per commit (per file and layer, not per trip), so the
few lists taken from it to the driver are bounded by the number of files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from operator import and_, or_
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlake.clock import Clock, utc_instant
from meterlake.schemas import (
    BRONZE,
    BRONZE_TABLE,
    GOLD,
    LEDGER,
    RAW,
    SILVER,
    SILVER_TABLE,
    SOURCE_FILE,
)

LAYERS = {BRONZE_TABLE: "bronze/yellow_taxi_raw", SILVER_TABLE: "silver/yellow_taxi_cleaned"}

DELIVERIES = "file_name string, arrival_id bigint, load_id bigint"

RESTORE = "restore to "  # followed by the version in the ledger's operation
UPKEEP = "table_name string, kind string, load_id bigint, source_file string, merge bigint"
MERGED, EXPIRED = "merged", "expired"


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (`spark.checkpoint.dir`)."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder every executor can reach "
            "(set the config or call sparkContext.setCheckpointDir)"
        )
    return folder


def fresh_root(spark: SparkSession, label: str) -> str:
    """A new, unique warehouse root for one run under the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/meterlake-{label}-{uuid.uuid4().hex[:12]}"


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Write rows to a new folder under the shared folder and return what it holds."""
    path = fresh_root(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def list_folder(spark: SparkSession, path: str) -> list[tuple[str, int, bool]]:
    """(path, bytes, whether it is a folder) of everything directly in a folder; none if it is missing."""
    fs, p = _fs(spark, path)
    return [(str(s.getPath()), s.getLen(), s.isDirectory()) for s in fs.listStatus(p)] if fs.exists(p) else []


class SchemaMismatch(ValueError):
    pass


class ExpiredVersion(ValueError):
    """A version whose rows upkeep has given up."""


def check_schema(df: DataFrame, expected, table_name: str) -> None:
    """Refuse an append whose column names or types differ from the table's
    declared schema (path-based Parquet appends would accept it silently)."""
    got = [(f.name, f.dataType) for f in df.schema.fields]
    want = [(f.name, f.dataType) for f in expected.fields]
    if got != want:
        diff = [f"{g} != {w}" for g, w in zip(got, want) if g != w] or [f"{len(got)} vs {len(want)} columns"]
        raise SchemaMismatch(f"{table_name}: schema differs from the declared one: {'; '.join(diff[:5])}")


class Warehouse:
    """Bronze, silver and gold tables plus the load ledger under one root folder.

    `added_columns` extends bronze by columns that later files gained; rows stored before
    have NULL there, and the other layers don't change.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        clock: Clock | None = None,
        added_columns: T.StructType | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.clock = clock or Clock()
        self.raw = T.StructType([*RAW.fields, *(added_columns or ())])
        # Ledger rows per table, read once and kept current by this writer (loads
        # assume a single writer per warehouse).
        # The name prefix of the gold sources, once report views are published from here.
        self.published_as: str | None = None
        self._ledger_cache: dict[str, list] | None = None
        self._upkeep_cache: list[Row] | None = None
        # Folders that this object wrote. Only these may be freed.
        self._made: set[str] = set()

    def schema(self, table_name: str) -> T.StructType:
        """The columns of bronze or silver."""
        if table_name == BRONZE_TABLE:
            return T.StructType([*self.raw.fields, *BRONZE.fields[len(RAW) :]])
        return SILVER

    # ------------------------------------------------------------ paths

    def path(self, table_name: str) -> str:
        if table_name in LAYERS:
            return f"{self.root}/{LAYERS[table_name]}"
        if table_name.startswith("gold."):
            return f"{self.root}/gold/{table_name.split('.', 1)[1]}"
        raise KeyError(table_name)

    @property
    def ledger_path(self) -> str:
        return f"{self.root}/_ledger"

    def create_namespace(self, name: str) -> None:
        make_dirs(self.spark, f"{self.root}/{name}")

    # ------------------------------------------------------------ ledger

    def ledger(self) -> DataFrame:
        if not path_exists(self.spark, self.ledger_path):
            return self.spark.createDataFrame([], LEDGER)
        return self.spark.read.schema(LEDGER).parquet(self.ledger_path)

    def ledger_rows(self, table_name: str) -> list:
        """Ledger rows of one table in load order (bounded by the number of commits)."""
        if self._ledger_cache is None:
            cache: dict[str, list] = {}
            for r in self.ledger().orderBy("table_name", "load_id").collect():
                cache.setdefault(r["table_name"], []).append(r)
            self._ledger_cache = cache
        return list(self._ledger_cache.get(table_name, []))

    def append_ledger(self, table_name: str, operation: str, commits: list[tuple[str | None, int]]) -> list:
        """Append one ledger row per (source_file, added_rows) commit, in order."""
        return self.append_ledger_many([(table_name, operation, commits)])

    def append_ledger_many(self, batches: list[tuple[str, str, list[tuple[str | None, int]]]]) -> list:
        """Append ledger rows for several tables in one write.

        Called only after the commits' rows are written, so a crash in between
        leaves rows without a ledger row, which readers ignore.
        """
        rows = []
        for table_name, operation, commits in batches:
            previous = self.ledger_rows(table_name)
            load_id = previous[-1]["load_id"] if previous else 0
            total = previous[-1]["total_rows"] if previous else 0
            held = {f: r["added_rows"] for f, r in self.current_copies(table_name).items()}
            for source_file, added in commits:
                load_id += 1
                total += added - (held.get(source_file, 0) if operation == "overwrite" else 0)
                committed = utc_instant(self.clock.now())
                rows.append(
                    Row(
                        table_name=table_name,
                        load_id=load_id,
                        source_file=source_file,
                        operation=operation,
                        committed_at=committed,
                        added_rows=int(added),
                        total_rows=int(total),
                    )
                )
            if self._ledger_cache is not None:
                self._ledger_cache.setdefault(table_name, []).extend(rows[len(rows) - len(commits) :])
        if rows:
            self.spark.createDataFrame(rows, LEDGER).coalesce(1).write.mode("append").parquet(self.ledger_path)
        return rows

    @property
    def deliveries_path(self) -> str:
        return f"{self.root}/_deliveries"

    def next_load_id(self, table_name: str) -> int:
        previous = self.ledger_rows(table_name)
        return previous[-1]["load_id"] + 1 if previous else 1

    def record_deliveries(self, loaded: list[tuple[str, int]]) -> None:
        """Remember which delivery (arrival id) each bronze file came from, for the
        commits that follow in the same order."""
        if loaded:
            first = self.next_load_id(BRONZE_TABLE)
            rows = [(name, arrival, first + i) for i, (name, arrival) in enumerate(loaded)]
            self.spark.createDataFrame(rows, DELIVERIES).coalesce(1).write.mode("append").parquet(self.deliveries_path)

    def deliveries(self) -> DataFrame:
        """(file_name, arrival_id): the delivery that each bronze file holds now."""
        if not path_exists(self.spark, self.deliveries_path):
            return self.spark.createDataFrame([], "file_name string, arrival_id bigint")
        current = [(f, r["load_id"], r["operation"]) for f, r in self.current_copies(BRONZE_TABLE).items()]
        commits = self.spark.createDataFrame(current, "name string, commit bigint, operation string")
        unnumbered = F.col("load_id").isNull() & (F.col("operation") == "append")  # of older warehouses
        # A delivery whose load stopped before its ledger row was never loaded.
        return (
            self.spark.read.schema(DELIVERIES)
            .parquet(self.deliveries_path)
            .join(commits, (F.col("file_name") == F.col("name")) & ((F.col("load_id") == F.col("commit")) | unnumbered))
            .groupBy("file_name")
            .agg(F.max_by("arrival_id", "commit").alias("arrival_id"))
        )

    def is_loaded(self, table_name: str, source_file: str) -> bool:
        """Whether the table's current version has the file (the skip check of loads)."""
        return source_file in self.current_copies(table_name)

    def has_rows(self, table_name: str, source_file: str) -> bool:
        """Whether any committed or uncommitted row of the file is on disk; prunes
        to the file's partition and stops at the first row."""
        return not self._scan(table_name).where(F.col(SOURCE_FILE) == source_file).isEmpty()

    def committed_files(self, table_name: str, up_to: int | None = None) -> list[str]:
        """Source files in the table's current version, or in that of a load id, in load order."""
        return list(self.current_copies(table_name, up_to))

    def current_copies(self, table_name: str, up_to: int | None = None) -> dict[str, Row]:
        """The ledger row behind each source file's rows, as of a load id."""
        rows = [r for r in self.ledger_rows(table_name) if up_to is None or r["load_id"] <= up_to]
        restored = [i for i, r in enumerate(rows) if r["operation"].startswith(RESTORE)]
        if not restored:
            return {r["source_file"]: r for r in rows}
        version = int(rows[restored[-1]]["operation"].removeprefix(RESTORE))
        return self.current_copies(table_name, version) | {r["source_file"]: r for r in rows[restored[-1] + 1 :]}

    def restore(self, table_name: str, version: int) -> None:
        """Make bronze or silver what it was at an earlier version, 0 for empty, by one ledger row.

        Nothing is written or removed besides: the versions in between stay readable.
        """
        rows = self.ledger_rows(table_name)
        total = next((r["total_rows"] for r in rows if r["load_id"] == version), 0)
        change = total - (rows[-1]["total_rows"] if rows else 0)
        self.append_ledger(table_name, f"{RESTORE}{version}", [(None, change)])

    # ------------------------------------------------------------ upkeep

    def upkeep(self) -> list[Row]:
        """The upkeep log in the order of its merges, read once and kept current by this writer."""
        if self._upkeep_cache is None:
            path = f"{self.root}/_upkeep"
            stored = self.spark.read.schema(UPKEEP).parquet(path).collect() if path_exists(self.spark, path) else []
            self._upkeep_cache = sorted(stored, key=lambda r: r["merge"] or 0)
        return self._upkeep_cache

    def record_upkeep(self, rows: list[tuple]) -> None:
        if rows:
            names = [part.split()[0] for part in UPKEEP.split(", ")]
            log = self.upkeep()
            self.spark.createDataFrame(rows, UPKEEP).coalesce(1).write.mode("append").parquet(f"{self.root}/_upkeep")
            log.extend(Row(**dict(zip(names, row))) for row in rows)

    def expired_up_to(self, table_name: str) -> int:
        """The newest version of a table that can't be read any more, or 0."""
        return max((r["load_id"] for r in self.upkeep() if (r["table_name"], r["kind"]) == (table_name, EXPIRED)), default=0)

    def merges(self, table_name: str) -> dict[tuple[int, str | None], int]:
        """The merge that holds a commit's rows now, for commits whose files were merged."""
        rows = [r for r in self.upkeep() if (r["table_name"], r["kind"]) == (table_name, MERGED)]
        return {(r["load_id"], r["source_file"]): r["merge"] for r in rows}

    def check_version(self, table_name: str, version: int | None) -> None:
        """Refuse a version that has expired."""
        if version and version <= self.expired_up_to(table_name):
            raise ExpiredVersion(f"{table_name}: version {version} has expired")

    @contextmanager
    def making(self, folder: str) -> Iterator[None]:
        """Remember which folders a write adds below `folder`."""
        before = {path for path, _, _ in list_folder(self.spark, folder)}
        yield
        self._made |= {path for path, _, is_folder in list_folder(self.spark, folder) if is_folder} - before

    def free(self, folder: str) -> bool:
        """Delete a folder if this object wrote it; folders of other sessions stay."""
        if folder not in self._made:
            return False
        fs, p = _fs(self.spark, folder)
        self._made.remove(folder)
        return bool(fs.delete(p, True))

    def merged_path(self, table_name: str) -> str:
        return f"{self.path(table_name)}_merged"

    def copy_folder(self, table_name: str, commit: Row) -> str | None:
        """The folder of the data files that hold a commit's rows; None if there are no rows."""
        load_id, source_file = commit["load_id"], commit["source_file"]
        merge = self.merges(table_name).get((load_id, source_file))
        if table_name in LAYERS:
            if merge:
                parent = f"{self.merged_path(table_name)}/merge={merge}/load_id={load_id}"
            elif self._first_commits(table_name)[source_file] == load_id:
                parent = self.path(table_name)
            else:
                parent = f"{self.replaced_path(table_name)}/load_id={load_id}"
            # Spark escapes some characters of a partition's name.
            named = f"/{SOURCE_FILE}={source_file}"
            return next((path for path, _, _ in list_folder(self.spark, parent) if unquote(path).endswith(named)), None)
        parent = f"{self.merged_path(table_name)}/merge={merge}" if merge else self.path(table_name)
        return next((path for path, _, _ in list_folder(self.spark, parent) if path.endswith(f"/load_id={load_id}")), None)

    def _first_commits(self, table_name: str) -> dict[str, int]:
        """The first commit of each source file. It lies in the table's own folder, later ones beside it."""
        found: dict[str, int] = {}
        for r in self.ledger_rows(table_name):
            found.setdefault(r["source_file"], r["load_id"])
        return found

    # ------------------------------------------------------------ tables

    def _scan(self, table_name: str) -> DataFrame:
        schema = self.schema(table_name)
        path = self.path(table_name)
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path).select(*schema.names)

    def read_layer(self, table_name: str, as_of: int | None = None) -> DataFrame:
        """Rows of bronze or silver as committed, optionally as of a load id.

        Only files with a ledger row are read; the file list becomes a partition
        filter, so Spark lists and scans just those directories.
        """
        self.check_version(table_name, as_of)
        return self.read_commits(table_name, list(self.current_copies(table_name, as_of).values()))

    def read_commits(self, table_name: str, commits: list[Row]) -> DataFrame:
        """The rows that the given commits of bronze or silver wrote, from wherever they lie now."""
        first, merges = self._first_commits(table_name), self.merges(table_name)
        own, beside, merged = [], [], []
        for r in commits:
            key = {SOURCE_FILE: r["source_file"], "load_id": r["load_id"]}
            if merge := merges.get((r["load_id"], r["source_file"])):
                merged.append(key | {"merge": merge})
            elif first[r["source_file"]] == r["load_id"]:
                own.append(r["source_file"])
            else:
                beside.append(key)
        rows = self._scan(table_name).where(F.col(SOURCE_FILE).isin(own))
        for path, keys in ((self.replaced_path(table_name), beside), (self.merged_path(table_name), merged)):
            if keys:
                rows = rows.union(self._copies(table_name, path, keys))
        return rows

    def replaced_path(self, table_name: str) -> str:
        return f"{self.path(table_name)}_replaced"

    def _copies(self, table_name: str, path: str, keys: list[dict]) -> DataFrame:
        """The copies below `path` with the given partition values; prunes to their folders."""
        schema = self.schema(table_name)
        wanted = reduce(or_, [reduce(and_, [F.col(name) == value for name, value in key.items()]) for key in keys])
        numbers = [T.StructField(name, T.LongType()) for name in keys[0] if name != SOURCE_FILE]
        return self.spark.read.schema(T.StructType([*schema.fields, *numbers])).parquet(path).where(wanted).select(*schema.names)

    def _write_copies(self, table_name: str, rows: DataFrame, load_ids: dict[str, int]) -> dict[str, int]:
        """Write rows of files that the table had before beside the old copies. Returns rows per file."""
        path = self.replaced_path(table_name)
        ids = F.create_map(*[F.lit(x) for item in load_ids.items() for x in item])
        with self.making(path):
            (
                rows.withColumn("load_id", ids[F.col(SOURCE_FILE)].cast("long"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("load_id", SOURCE_FILE)
                .parquet(path)
            )
        keys = [{SOURCE_FILE: f, "load_id": i} for f, i in load_ids.items()]
        written = self._copies(table_name, path, keys).groupBy(SOURCE_FILE).count().collect()
        return dict.fromkeys(load_ids, 0) | {r[SOURCE_FILE]: r["count"] for r in written}

    def replace_files(self, table_name: str, rows: DataFrame, files: list[str]) -> dict[str, int]:
        """Write new copies of loaded files beside the old ones and switch to them.

        The switch is the append of one overwrite row per file to the ledger: a stop
        before it leaves the old copies in place. Returns rows written per file.
        """
        schema = self.schema(table_name)
        out = rows.select(*schema.names)
        check_schema(out, schema, table_name)
        first = self.next_load_id(table_name)
        counts = self._write_copies(table_name, out, {f: first + i for i, f in enumerate(files)})
        self.append_ledger(table_name, "overwrite", list(counts.items()))
        return counts

    def copy_counts(self, table_name: str) -> dict[tuple[str, int], int]:
        """Stored rows of every file's copies, by file and the load id of the commit that wrote them.
        Scans that read no data columns."""
        first, merges = self._first_commits(table_name), self.merges(table_name)
        own = self._scan(table_name).groupBy(SOURCE_FILE).count().collect()
        counts = {(r[SOURCE_FILE], first.get(r[SOURCE_FILE])): r["count"] for r in own}
        for path, column in ((self.replaced_path(table_name), ""), (self.merged_path(table_name), "merge long, ")):
            if path_exists(self.spark, path):
                stored = self.spark.read.schema(f"{column}load_id long, {SOURCE_FILE} string").parquet(path)
                for r in stored.groupBy(*stored.columns).count().collect():
                    if not column or merges.get((r["load_id"], r[SOURCE_FILE])) == r["merge"]:
                        counts[r[SOURCE_FILE], r["load_id"]] = r["count"]
        return counts

    def read_bronze(self, as_of: int | None = None) -> DataFrame:
        return self.read_layer(BRONZE_TABLE, as_of)

    def read_silver(self, as_of: int | None = None) -> DataFrame:
        return self.read_layer(SILVER_TABLE, as_of)

    def read_uncommitted_scan(self, table_name: str) -> DataFrame:
        """Everything on disk for a layer, committed or not (for audits only)."""
        return self._scan(table_name)

    def gold_version_path(self, name: str, load_id: int) -> str:
        """Folder of one published version of a gold table."""
        return f"{self.path(f'gold.{name}')}/load_id={load_id}"

    def read_gold(self, name: str, as_of: int | None = None) -> DataFrame:
        """The current version of a gold table (or the one at a ledger load id).

        A refresh writes a new version folder and then its ledger row, so the
        switch to new contents is the ledger append: readers never see a
        half-written table, and nothing is deleted.
        """
        versions = [r for r in self.ledger_rows(f"gold.{name}") if as_of is None or r["load_id"] <= as_of]
        if not versions:
            return self.spark.createDataFrame([], GOLD[name])
        self.check_version(f"gold.{name}", versions[-1]["load_id"])
        return self.spark.read.schema(GOLD[name]).parquet(self.copy_folder(f"gold.{name}", versions[-1]))

    def write_partitions(self, table_name: str, rows: DataFrame, files: list[str]) -> dict[str, int]:
        """Dynamic partition overwrite of the given source files, leaving every other
        month alone (a retry leaves one copy). Returns rows written per file.

        A single-file write counts its rows with an `Observation` on the write
        itself; a multi-file write reads back the per-partition counts. Files whose
        earlier load was undone are written beside the copy that undone versions hold.
        """
        schema = self.schema(table_name)
        out = rows.select(*schema.names)
        check_schema(out, schema, table_name)
        known = self._first_commits(table_name)
        if again := [f for f in files if f in known]:
            first = self.next_load_id(table_name)
            load_ids = {f: first + i for i, f in enumerate(files) if f in known}
            counts = self._write_copies(table_name, out.where(F.col(SOURCE_FILE).isin(again)), load_ids)
            new = [f for f in files if f not in known]
            return counts | (self.write_partitions(table_name, out.where(F.col(SOURCE_FILE).isin(new)), new) if new else {})
        observation = Observation()
        if len(files) == 1:
            out = out.observe(observation, F.count(F.lit(1)).alias("rows"))
        with self.making(self.path(table_name)):
            (
                out.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(SOURCE_FILE)
                .parquet(self.path(table_name))
            )
        if len(files) == 1:
            return {files[0]: int(observation.get["rows"])}
        return self.partition_counts(table_name, files)

    def partition_counts(self, table_name: str, files: list[str]) -> dict[str, int]:
        """Rows on disk per source file, for the given files (reads no data columns)."""
        if not files or not path_exists(self.spark, self.path(table_name)):
            return {}
        counts = (
            self._scan(table_name)
            .where(F.col(SOURCE_FILE).isin(files))
            .groupBy(SOURCE_FILE)
            .count()
            .collect()
        )
        return {r[SOURCE_FILE]: r["count"] for r in counts}
