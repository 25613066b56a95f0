"""Key-ranged document tables on Parquet, with a snapshot for every write.

Layout of a table folder::

    _versions/0000000001.json                 schema, key name, split points, and where each range lies
    _load=5f0c.../range_id=0/part-*.parquet   the ranges that one write made
    _load=5f0c.../range_id=1/part-*.parquet
    ...

With split points ``s1 < ... < sk`` a document lives in range ``i``, the number
of split points ``<= _id``.  Each range is sorted by key: files in name order,
rows in file order.

A write puts its ranges into a folder of its own and then adds the next version
file in one step, so readers see the table before the write or after it, and a
stopped write leaves the table as it was.  No data file is ever changed or moved:
earlier versions stay readable until the table's owner deletes the folders that
:func:`unused_folders` lists.  Two writers can work at once.  The second to finish
keeps both results when they wrote different ranges, else it fails.  This needs a
file system on which a file cannot be renamed onto another one, such as HDFS.

Few changes to a large range can be kept beside it, in a load of their own that has the column ``_gone`` for
removed documents.  Readers put the two together by key, until the range is written again.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

from keyshelf import fs
from keyshelf.functions.keys import KEY, check_split_points, key_predicate, range_bounds_for

VERSIONS_DIR = "_versions"
EMPTY_DIR = "_empty"
RANGE_COL = "range_id"
LOAD_COL = "_load"
GONE_COL = "_gone"
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class TableMissingError(FileNotFoundError):
    """Raised when a source table, or the asked version of it, does not exist."""


class WriteConflictError(RuntimeError):
    """Raised when another write changed the same part of a table in the meantime."""


@dataclass
class Layout:
    schema: StructType
    split_points: list[str] = field(default_factory=list)
    key: str = KEY

    @property
    def n_ranges(self) -> int:
        return len(self.split_points) + 1


@dataclass
class Version:
    """One state of a table.

    ``ranges`` gives the load that holds each range; ``whole`` the loads of which no range was replaced.
    ``applied`` lists the names of the loads that went into this state.
    ``changes`` gives the load that holds the changes kept beside a range.
    """

    number: int
    layout: Layout
    ranges: dict[int, str] = field(default_factory=dict)
    whole: list[str] = field(default_factory=list)
    applied: list[str] = field(default_factory=list)
    changes: dict[int, str] = field(default_factory=dict)

    def to_json(self) -> str:
        def by_load(places: dict[int, str]) -> dict[str, list[int]]:
            found: dict[str, list[int]] = {}
            for n, load in sorted(places.items()):
                found.setdefault(load, []).append(n)
            return found

        return json.dumps(
            {
                "key": self.layout.key, "schema": json.loads(self.layout.schema.json()), "split_points": self.layout.split_points,
                "ranges": by_load(self.ranges), "whole": self.whole, "applied": self.applied, "changes": by_load(self.changes),
            },
            ensure_ascii=False, indent=1,
        )

    @staticmethod
    def from_json(number: int, text: str) -> "Version":
        raw = json.loads(text)
        layout = Layout(StructType.fromJson(raw["schema"]), check_split_points(raw["split_points"]), raw["key"])
        ranges, changes = ({n: load for load, held in raw.get(part, {}).items() for n in held} for part in ("ranges", "changes"))
        return Version(number, layout, ranges, raw["whole"], raw["applied"], changes)

    def with_load(
        self, layout: Layout, load: str, written: list[int], replaced: list[int], names: list[str], beside: bool = False
    ) -> "Version":
        """The next state, in which a load's ranges take the place of ``replaced`` ones, or lie beside them as changes."""
        if beside:
            changes = self.changes | dict.fromkeys(written, load)
            return Version(self.number + 1, layout, self.ranges, self.whole, self.applied + names, changes)
        changes = {n: other for n, other in self.changes.items() if n not in set(replaced)}
        kept = {n: other for n, other in self.ranges.items() if n not in set(replaced)}
        hit = {self.ranges[n] for n in replaced if n in self.ranges}
        whole = [other for other in self.whole if other not in hit] + ([load] if written else [])
        return Version(self.number + 1, layout, kept | dict.fromkeys(written, load), whole, self.applied + names, changes)

    def limited_to(self, wanted: set[int]) -> "Version":
        """The same state with some of its ranges only, so that reading it needs no filter on many range numbers."""
        ranges, changes = ({n: load for n, load in held.items() if n in wanted} for held in (self.ranges, self.changes))
        cut = {load for n, load in self.ranges.items() if n not in wanted}
        return replace(self, ranges=ranges, whole=[load for load in self.whole if load not in cut], changes=changes)


def load_folder(path: str, load: str) -> str:
    """Where a write keeps its ranges."""
    return fs.join(path, f"{LOAD_COL}={load}")


def versions(spark: SparkSession, path: str) -> list[int]:
    """The numbers of all versions that can be read, oldest first."""
    return [int(name.split(".")[0]) for name in fs.list_names(spark, fs.join(path, VERSIONS_DIR)) if name.endswith(".json") and name[0] != "."]


def _version_file(path: str, number: int) -> str:
    return fs.join(path, VERSIONS_DIR, f"{number:010d}.json")


def read_version(spark: SparkSession, path: str, number: int | None = None) -> Version:
    """The newest version of a table, or the one with the given number."""
    found = versions(spark, path)
    if not found or number is not None and number not in found:
        raise TableMissingError(f"table not found: {path}" + (f", version {number}" if found else ""))
    number = found[-1] if number is None else number
    return Version.from_json(number, fs.read_text(spark, _version_file(path, number)))


def commit(spark: SparkSession, path: str, version: Version) -> bool:
    """Make a version the newest; False when one with its number exists."""
    for folder in (VERSIONS_DIR, EMPTY_DIR):
        fs.mkdirs(spark, fs.join(path, folder))
    return fs.write_text(spark, _version_file(path, version.number), version.to_json(), replace=False)


def commit_load(
    spark: SparkSession, path: str, base: Version, layout: Layout, load: str, written: list[int], replaced: list[int],
    names: list[str], beside: bool = False,
) -> Version:
    """Commit a load that was worked out from ``base``, and record it as applied under ``names``.

    Versions that other writes added since are kept, unless they changed the layout or one of the ranges
    that this load replaces; then the load fails and the table stays as it is.
    """
    newest = base
    while True:
        following = newest.with_load(layout, load, written, replaced, names, beside)
        if commit(spark, path, following):
            return following
        newest = read_version(spark, path)
        touched = [
            n for n in replaced
            if newest.ranges.get(n) != base.ranges.get(n) or newest.changes.get(n) != base.changes.get(n)
        ]
        if touched or newest.layout != base.layout or set(names) & set(newest.applied):
            raise WriteConflictError(f"another write changed {path} (ranges {touched[:5]}); run this one again")


def restore_version(spark: SparkSession, path: str, number: int) -> Version:
    """Make an earlier version the newest state again, as a version of its own."""
    newest = read_version(spark, path)
    restored = replace(read_version(spark, path, number), number=newest.number + 1)
    if not commit(spark, path, restored):
        raise WriteConflictError(f"another write changed {path}; run this one again")
    return restored


def unused_folders(spark: SparkSession, path: str, keep: int = 1) -> list[str]:
    """Version files and data folders that the newest ``keep`` versions do not need.

    Nothing is deleted. The table's owner can delete them once no job reads older versions and no write
    is under way, version files first. Folders of writes that were stopped are among them.
    """
    found = versions(spark, path)
    kept = found[-max(1, keep):]
    states = [read_version(spark, path, n) for n in kept]
    needed = {load for state in states for load in (*state.ranges.values(), *state.changes.values())}
    loads = [n for n in fs.list_names(spark, path) if n.startswith(LOAD_COL + "=") and n.split("=", 1)[1] not in needed]
    return [_version_file(path, n) for n in found if n not in kept] + [fs.join(path, n) for n in loads]


def table_exists(spark: SparkSession, path: str) -> bool:
    return bool(versions(spark, path))


def read_layout(spark: SparkSession, path: str) -> Layout:
    return read_version(spark, path).layout


def settled_version(spark: SparkSession, path: str) -> Version:
    """The newest version, for work on single files; fails while changes are kept beside ranges."""
    state = read_version(spark, path)
    if state.changes:
        raise ValueError(f"{path} has changes beside its ranges; fold them in with compact_table first")
    return state


def _read_folders(spark: SparkSession, path: str, version: Version, folders: set[str], *more: StructField) -> DataFrame:
    schema = StructType(
        [*version.layout.schema.fields, *more, StructField(LOAD_COL, StringType()), StructField(RANGE_COL, IntegerType(), False)]
    )
    reader = spark.read.schema(schema).option("basePath", path).option("mergeSchema", "false")
    # Spark lists each folder in a task of its own, which takes far longer than the listing. A few tasks share them here.
    usual = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, min(int(usual), 2 * spark.sparkContext.defaultParallelism))
    try:
        return reader.parquet(*sorted(folders or {fs.join(path, EMPTY_DIR)})).drop(LOAD_COL)
    finally:
        spark.conf.set(LISTING_TASKS, usual)


def read_changes(spark: SparkSession, path: str, version: Version) -> DataFrame:
    """The changes kept beside ranges: one row per changed key, with ``_gone`` and ``range_id``."""
    folders = {fs.join(load_folder(path, load), f"{RANGE_COL}={n}") for n, load in version.changes.items()}
    return _read_folders(spark, path, version, folders, StructField(GONE_COL, BooleanType()))


def read_ranges(spark: SparkSession, path: str, version: Version, only: Iterable[int] | None = None) -> DataFrame:
    """All documents of a version, or those of the ranges in ``only``, with their ``range_id``.

    Changes kept beside ranges follow the other documents.  Only ranges that have some are joined with them.
    """
    if only is not None:
        version = version.limited_to(set(only))
    whole = set(version.whole)
    folders = {load_folder(path, load) for load in version.ranges.values() if load in whole}
    folders |= {fs.join(load_folder(path, load), f"{RANGE_COL}={n}") for n, load in version.ranges.items() if load not in whole}
    stored = _read_folders(spark, path, version, folders)
    if not version.changes:
        return stored
    changes = read_changes(spark, path, version)
    changed = F.col(RANGE_COL).isin(sorted(version.changes))
    valid = stored.where(changed).join(changes.select(RANGE_COL, version.layout.key), [RANGE_COL, version.layout.key], "left_anti")
    added = changes.where(~F.col(GONE_COL)).drop(GONE_COL)
    return stored.where(~changed).unionByName(valid).unionByName(added)


def read_table(
    spark: SparkSession,
    path: str,
    *,
    start_key: str | None = None,
    end_key: str | None = None,
    with_range: bool = False,
    version: int | None = None,
) -> DataFrame:
    """Read a key-ranged table, optionally limited to inclusive key bounds.

    Bounds become both a pushed-down Parquet filter on the key and a
    ``range_id`` filter, so folders that cannot hold matching keys are pruned
    before any file is opened.  ``version`` reads an earlier state.  A missing
    table raises :class:`TableMissingError`.
    """
    state = read_version(spark, path, version)
    df = read_ranges(spark, path, state)
    cond = key_predicate(F.col(state.layout.key), start_key, end_key)
    if cond is not None:
        lo, hi = range_bounds_for(state.layout.split_points, start_key, end_key)
        df = df.where(F.col(RANGE_COL).between(lo, hi) & cond)
    return df if with_range else df.drop(RANGE_COL)


def read_source(
    spark: SparkSession,
    path: str,
    *,
    start_key: str | None = None,
    end_key: str | None = None,
    key: str = KEY,
) -> DataFrame:
    """Read either a key-ranged table or a plain Parquet folder with a key column."""
    if table_exists(spark, path):
        return read_table(spark, path, start_key=start_key, end_key=end_key)
    if not fs.exists(spark, path):
        raise TableMissingError(f"table not found: {path}")
    df = spark.read.parquet(path)
    if key not in df.columns:
        raise ValueError(f"{path} has no key column {key!r}")
    cond = key_predicate(F.col(key), start_key, end_key)
    return df if cond is None else df.where(cond)
