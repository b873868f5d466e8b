"""Upkeep of a warehouse: fewer, larger files and an end to old versions.

Every load and refresh adds files and a version. Upkeep gives up all but the newest versions,
rewrites the current copies whose files are small, and frees what no remaining version needs.
Each step ends with a row in the upkeep log, and only then do readers see it: a stop at any point
leaves every table readable, and the next run goes on. Readers that started before should be done.

Only folders that the same `Warehouse` object wrote are deleted. What earlier sessions wrote stays
on disk, unread; `unused_folders` lists it for whoever looks after the storage.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from meterlake.schemas import BRONZE_TABLE, GOLD_TABLES, SILVER_TABLE, SOURCE_FILE
from meterlake.sources.warehouse import EXPIRED, LAYERS, MERGED, Warehouse, list_folder

KEEP = 3
TARGET_BYTES = 128 << 20
TABLES = (BRONZE_TABLE, SILVER_TABLE, *(f"gold.{name}" for name in GOLD_TABLES))
UPKEEP_RESULT = (
    "table_name string, versions_before bigint, versions_kept bigint, current_rows bigint, "
    "files_before bigint, files_after bigint"
)


@dataclass
class Copy:
    """The data files that hold one commit's rows."""

    commit: Row
    sizes: list[int]

    def small(self, target: int) -> bool:
        """Whether two of its files together are below the target size."""
        return len(self.sizes) > 1 and sum(sorted(self.sizes)[:2]) < target

    def parts(self, target: int) -> int:
        return max(1, sum(self.sizes) // target)


def current_commits(wh: Warehouse, table_name: str, version: int | None = None) -> list[Row]:
    """The commits whose rows make up a version of a table, by default the newest."""
    if table_name in LAYERS:
        return list(wh.current_copies(table_name, version).values())
    return [r for r in wh.ledger_rows(table_name) if version is None or r["load_id"] <= version][-1:]


def _copies(wh: Warehouse, table_name: str) -> list[Copy]:
    found = []
    for commit in current_commits(wh, table_name):
        folder = wh.copy_folder(table_name, commit)
        files = list_folder(wh.spark, folder) if folder else []
        found.append(Copy(commit, [size for path, size, _ in files if path.rsplit("/", 1)[1][0] not in "._"]))
    return found


def expire_versions(wh: Warehouse, table_name: str, keep: int = KEEP) -> None:
    """Refuse reads of all but the newest `keep` versions from now on."""
    if keep < 1:
        raise ValueError("at least one version has to stay")
    old = [r["load_id"] for r in wh.ledger_rows(table_name)][:-keep]
    if old and old[-1] > wh.expired_up_to(table_name):
        wh.record_upkeep([(table_name, EXPIRED, old[-1], None, None)])


def merge_small_files(wh: Warehouse, table_name: str, target: int = TARGET_BYTES) -> int:
    """Rewrite current copies until no two files of one are together below the target size.

    All copies that need it are rewritten in one job, dealt by a hash of their rows. Merged files
    can turn out smaller than their parts, so this repeats while any are left. Returns the
    number of copies rewritten.
    """
    rewritten = 0
    while small := [c for c in _copies(wh, table_name) if c.small(target)]:
        # Folders count too: a run that stopped may have left one that the log doesn't know.
        folders = [int(path.rsplit("=", 1)[1]) for path, _, _ in list_folder(wh.spark, wh.merged_path(table_name))]
        merge = 1 + max([0, *folders, *(r["merge"] or 0 for r in wh.upkeep())])
        path = f"{wh.merged_path(table_name)}/merge={merge}"
        with wh.making(path):
            if table_name in LAYERS:
                _dealt(wh.read_commits(table_name, [c.commit for c in small]), small, target).write.partitionBy(
                    "load_id", SOURCE_FILE
                ).parquet(path)
            else:
                rows = wh.read_gold(table_name.split(".", 1)[1])
                rows.coalesce(small[0].parts(target)).write.parquet(f"{path}/load_id={small[0].commit['load_id']}")
        wh.record_upkeep([(table_name, MERGED, c.commit["load_id"], c.commit["source_file"], merge) for c in small])
        rewritten += len(small)
    return rewritten


def _dealt(rows: DataFrame, copies: list[Copy], target: int) -> DataFrame:
    """Rows with their load id, dealt so that each task writes one file of about the target size.

    Every part of a copy has a task of its own. Were parts dealt by a hash, several could meet in one
    task, which then sorts them all.
    """

    def lookup(values: dict[str, int]):
        return F.create_map(*[F.lit(x) for item in values.items() for x in item])[F.col(SOURCE_FILE)]

    parts = {c.commit["source_file"]: c.parts(target) for c in copies}
    first = dict(zip(parts, accumulate(parts.values(), initial=0)))
    part = F.pmod(F.xxhash64(*rows.columns), lookup(parts))
    load_ids = {c.commit["source_file"]: c.commit["load_id"] for c in copies}
    return rows.withColumn("load_id", lookup(load_ids)).repartitionById(
        sum(parts.values()), (lookup(first) + part).cast("int")
    )


def unused_folders(wh: Warehouse, table_name: str) -> list[str]:
    """Folders of data files that no readable version of a table needs."""
    versions = [r["load_id"] for r in wh.ledger_rows(table_name) if r["load_id"] > wh.expired_up_to(table_name)]
    needed = {
        (r["load_id"], r["source_file"]): r for version in versions for r in current_commits(wh, table_name, version)
    }
    used = {wh.copy_folder(table_name, commit) for commit in needed.values()}
    own, merged = wh.path(table_name), wh.merged_path(table_name)
    beside = [wh.replaced_path(table_name)] if table_name in LAYERS else []
    parents = [own, *beside, *(path for path, _, _ in list_folder(wh.spark, merged))]
    folders = [path for parent in parents for path, _, is_folder in list_folder(wh.spark, parent) if is_folder]
    return [f for f in folders if not any(u and f"{u}/".startswith(f"{f}/") for u in used)]


def maintain(wh: Warehouse, keep: int = KEEP, target: int = TARGET_BYTES) -> list[tuple]:
    """Expire old versions and merge small files of all six tables; rows of UPKEEP_RESULT.

    Current rows and those of the versions kept stay the same, and a second run changes nothing.
    """
    before = {name: sum(len(c.sizes) for c in _copies(wh, name)) for name in TABLES}
    for name in TABLES:
        expire_versions(wh, name, keep)
        merge_small_files(wh, name, target)
        for folder in unused_folders(wh, name):
            wh.free(folder)
    if wh.published_as is not None:  # published views must not read freed files
        from meterlake.plans.publish import build_reports

        build_reports(wh, wh.published_as)
    return [
        (
            name,
            len(wh.ledger_rows(name)),
            min(keep, len(wh.ledger_rows(name))),
            (wh.read_layer(name) if name in LAYERS else wh.read_gold(name.split(".", 1)[1])).count(),
            before[name],
            sum(len(c.sizes) for c in _copies(wh, name)),
        )
        for name in TABLES
    ]
