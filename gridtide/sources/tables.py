"""Parquet tables and logs with atomic commits, so an interrupted job can safely be rerun.

Parquet has no transactions, so files are never modified or deleted. Each write goes to a new
directory, which readers ignore until it is committed. Concurrent writers are not supported.
"""

import datetime as dt
import json
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import astuple, dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from gridtide import schemas
from gridtide.functions.dates import date_key_sql
from gridtide.operators import skew, upserts
from gridtide.operators.periods import between
from gridtide.session import materialize, run_concurrently
from gridtide.sources import filesystem
from gridtide.sources.filesystem import COMMIT_MARKER

PARTITION_COLUMN = "part"
MONTH_COLUMN = "year_month"
MANIFEST_FILE = "_contents.json"

# Writes of more days than this are partitioned by month, to avoid many small files in bulk loads.
MAX_DAILY_PARTITIONS = 62


@dataclass(frozen=True)
class PartitionMetadata:
    """A partition's directory, the number of partitions written there, and its lineage, if any."""

    folder: str
    n_in_folder: int
    derived_from: str | None = None


@dataclass(frozen=True)
class Table:
    """A versioned, copy-on-write table. A missing directory is treated as an empty table.

    The table is partitioned by day or, without a date column, into ``n_buckets`` hash buckets of
    its first key. An update writes only the affected partitions, plus a manifest that points to
    earlier directories for the rest. Reads return a snapshot that later writes do not affect.
    """

    spark: SparkSession
    path: str
    schema: schemas.Schema
    keys: Sequence[str] = ()
    date_column: str | None = None
    n_buckets: int = 1

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return filesystem.get_latest_version_dir(self.spark, self.path) is not None

    def read(
        self, start: dt.date | None = None, end: dt.date | None = None
    ) -> DataFrame:
        """Read all rows, or those dated from ``start`` to ``end``, pruning other partitions."""
        df = self._read_parts(_day_number_range(start, end))
        return between(df, start, end, self.date_column)

    def read_parts_of(self, df: DataFrame) -> DataFrame:
        """Read the partitions (days or buckets) that the rows of ``df`` belong to."""
        return self._read_parts(self._parts_of(df))

    def create(self, df: DataFrame | None = None, arranged: bool = False) -> None:
        """Create the table if it does not exist, empty or from ``df`` as in ``overwrite``."""
        if not self.exists():
            df = schemas.create_empty_df(self.spark, self.schema) if df is None else df
            self.overwrite(df, arranged)

    def create_from_log(
        self,
        log_df: DataFrame,
        version_cols: Sequence[str],
        deduplicate: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Create the table, if it does not exist, from the latest record per key in a log.

        ``deduplicate`` selects those records by ``version_cols``. Deduplication and the output
        file layout share a single shuffle.
        """
        if not self.exists():
            log_df = skew.deduplicate_hot_keys(
                log_df, list(self.keys), list(version_cols)
            )
            self._write(
                deduplicate(self._arrange(log_df)),
                kept={},
                arranged=self._keyed_by_date,
            )

    def overwrite(self, df: DataFrame, arranged: bool = False) -> None:
        """Replace the table's entire contents with ``df``.

        ``arranged`` skips the shuffle: each task writes one file per directory it has rows for.
        """
        self._write(df, kept={}, arranged=arranged)

    def mirror(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, rewriting only the partitions that have changed."""
        if not self.exists():
            self.overwrite(df)
            return
        signed_df = schemas.conform_to_schema(df, self.schema).withColumn(
            "sign", lit(1)
        )
        signed_df = signed_df.union(self.read().withColumn("sign", lit(-1)))
        diff_df = signed_df.groupBy(*self.schema).agg(F.sum("sign").alias("surplus"))
        changed_partitions = self._parts_of(diff_df.filter("surplus != 0"))
        self._rewrite(
            changed_partitions, lambda _target_df: self._within(df, changed_partitions)
        )

    def merge(self, batch_df: DataFrame) -> None:
        """Apply ``upserts.merge``, rejecting a batch that contains duplicate keys."""
        batch_df = materialize(batch_df)
        partitions, _ = run_concurrently(
            self.spark,
            lambda: self._parts_of(batch_df),
            lambda: upserts.require_unique(batch_df, self.keys),
        )
        self._rewrite(
            partitions,
            lambda target_df: upserts.merge(
                target_df, batch_df, self.keys, self._arrange
            ),
            self._keyed_by_date,
        )

    def upsert_latest(self, batch_df: DataFrame, version_cols: Sequence[str]) -> None:
        """Apply ``upserts.upsert_by_version`` to the batch's keys, leaving other rows unchanged.

        The batch is scanned several times: for its dates, for its keys and in full.
        """

        def apply_upsert(target_df: DataFrame) -> DataFrame:
            updates_df = skew.deduplicate_hot_keys(
                batch_df.select(target_df.columns), list(self.keys), list(version_cols)
            )
            return upserts.upsert_by_version(
                target_df, updates_df, self.keys, version_cols, self._arrange
            )

        self._rewrite(self._parts_of(batch_df), apply_upsert, self._keyed_by_date)

    def replace_range(self, batch_df: DataFrame, start: dt.date, end: dt.date) -> None:
        """Apply ``upserts.replace_range``. An empty batch counts as a failed run and is ignored."""
        batch_df = materialize(between(batch_df, start, end, self.date_column))
        if not batch_df.isEmpty():
            days_in_range = filter(
                _day_number_range(start, end).__contains__, self._contents()
            )
            self._rewrite(
                self._parts_of(batch_df).union(days_in_range),
                lambda target_df: upserts.replace_range(
                    target_df, batch_df, start, end, self.date_column
                ),
            )

    def replace_groups(self, groups_df: DataFrame, df: DataFrame) -> None:
        """Delete the rows that match ``groups_df`` on all its columns, then insert ``df``."""
        self._rewrite(
            self._parts_of(groups_df),
            lambda target_df: target_df.join(
                groups_df, groups_df.columns, "left_anti"
            ).unionByName(schemas.conform_to_schema(df, self.schema)),
        )

    def derive(
        self,
        sources: Sequence["Table"],
        transform: Callable[..., DataFrame],
        context: str = "",
        arranged: bool = False,
    ) -> None:
        """Refresh the table by applying ``transform`` to the sources, skipping up-to-date days.

        Each output day must depend only on the same day in the sources, and must exist in the
        first source. ``context`` identifies any other dependencies. Set ``arranged`` if
        ``transform`` returns rows range-partitioned by date, to write them without another shuffle.
        """
        source_manifests = [source._contents() for source in sources]
        lineage_by_day = {
            day: " ".join(
                [
                    context,
                    *(
                        manifest[day].folder
                        for manifest in source_manifests
                        if day in manifest
                    ),
                ]
            )
            for day in source_manifests[0]
        }
        target_manifest = self._contents()
        up_to_date = {
            day: target_manifest[day]
            for day, lineage in lineage_by_day.items()
            if day in target_manifest and target_manifest[day].derived_from == lineage
        }
        stale_days = lineage_by_day.keys() - up_to_date
        if stale_days or up_to_date != target_manifest or not self.exists():
            df = transform(*(source._read_parts(stale_days) for source in sources))
            self._write(df, up_to_date, stale_days, lineage_by_day, arranged)

    def superseded(self) -> list[str]:
        """List the old version and partition directories that the table no longer references."""
        latest_dir = filesystem.get_latest_version_dir(self.spark, self.path)
        if latest_dir is None:
            return []
        active_dirs = {metadata.folder for metadata in self._contents().values()}
        obsolete_dirs = []
        for version_dir in filesystem.list_version_dirs_before(
            self.spark, self.path, latest_dir
        ):
            data_dirs = set(self._folders(version_dir).values())
            replaced_dirs = [
                f"{self.path}/{path}" for path in sorted(data_dirs - active_dirs)
            ]
            obsolete_dirs += replaced_dirs if data_dirs & active_dirs else [version_dir]
        return obsolete_dirs

    @property
    def _part(self) -> str:
        """The SQL expression for a row's partition ID."""
        if self.date_column:
            return date_key_sql(self.date_column)
        return (
            f"pmod(xxhash64(`{self.keys[0]}`), {self.n_buckets})"
            if self.n_buckets > 1
            else "0"
        )

    @property
    def _keyed_by_date(self) -> bool:
        return self.date_column in self.keys

    def _arrange(self, df: DataFrame) -> DataFrame:
        """Range-partition date-keyed rows to colocate keys and limit the dates per task."""
        if not self._keyed_by_date:
            return df
        other_keys = (name for name in self.keys if name != self.date_column)
        return df.repartitionByRange(self.date_column, *other_keys)

    def _parts_of(self, df: DataFrame) -> set[int]:
        """Collect the partition IDs in ``df``. The result is bounded by the day or bucket count."""
        return {
            partition for (partition,) in df.selectExpr(self._part).distinct().collect()
        }

    def _within(self, df: DataFrame, partitions: Iterable[int]) -> DataFrame:
        return df.filter(f"{self._part} IN ({', '.join(map(str, partitions))})")

    def _read_parts(self, partitions: Collection[int]) -> DataFrame:
        """Read fully selected directories in one scan, the rest in a filtered scan per version."""
        selected = {
            partition: metadata
            for partition, metadata in self._contents().items()
            if partition in partitions
        }
        n_selected_by_dir = Counter(metadata.folder for metadata in selected.values())
        full_scan_partitions = []
        days_by_version = defaultdict(list)
        for partition, metadata in selected.items():
            if n_selected_by_dir[metadata.folder] == metadata.n_in_folder:
                full_scan_partitions.append(partition)
            else:
                days_by_version[metadata.folder.partition("/")[0]].append(partition)

        def scan(partition_ids: list[int]) -> DataFrame:
            paths = sorted(
                {
                    f"{self.path}/{selected[partition].folder}"
                    for partition in partition_ids
                }
            )
            return _read_parquet(self.spark, self.schema, paths)

        partial_scans = (
            self._within(scan(days), days) for days in days_by_version.values()
        )
        return reduce(DataFrame.union, partial_scans, scan(full_scan_partitions))

    def _rewrite(
        self,
        partitions: Collection[int],
        transform: Callable[[DataFrame], DataFrame],
        arranged: bool = False,
    ) -> None:
        if partitions or not self.exists():
            unchanged = {
                partition: metadata
                for partition, metadata in self._contents().items()
                if partition not in partitions
            }
            self._write(
                transform(self._read_parts(partitions)),
                unchanged,
                partitions,
                arranged=arranged,
            )

    def _write(
        self,
        df: DataFrame,
        kept: dict[int, PartitionMetadata],
        changed_partitions: Collection[int] | None = None,
        lineage_by_day: dict[int, str] | None = None,
        arranged: bool = False,
    ) -> None:
        by_month = self.date_column and (
            changed_partitions is None or len(changed_partitions) > MAX_DAILY_PARTITIONS
        )
        partition_col, partition_expr = (
            (MONTH_COLUMN, f"{self._part} div 100")
            if by_month
            else (PARTITION_COLUMN, self._part)
        )
        df = schemas.conform_to_schema(df, self.schema).withColumn(
            partition_col, expr(partition_expr)
        )
        if not arranged:
            # Rebalancing splits a large partition across tasks and writes a small one as one file.
            df = df.hint("rebalance", partition_col)
        with filesystem.new_write(self.spark, self.path) as version_dir:
            df.write.partitionBy(partition_col).parquet(version_dir, compression="zstd")
            written = self._parts_in(version_dir, by_month)
            for day in written if lineage_by_day else ():
                written[day] = replace(written[day], derived_from=lineage_by_day[day])
            partitions = {
                partition: astuple(metadata)
                for partition, metadata in sorted((kept | written).items())
            }
            manifest_json = json.dumps(
                {"schema": schemas.to_ddl(self.schema), "parts": partitions}
            )
            filesystem.write_note(
                self.spark, f"{version_dir}/{MANIFEST_FILE}", manifest_json
            )

    def _parts_in(
        self, version_dir: str, by_month: bool
    ) -> dict[int, PartitionMetadata]:
        data_dirs = self._folders(version_dir)
        if not by_month:
            return {
                partition: PartitionMetadata(path, 1)
                for partition, path in data_dirs.items()
            }
        paths = [f"{self.path}/{path}" for path in data_dirs.values()]
        days = self._parts_of(_read_parquet(self.spark, self.schema, paths))
        days_per_month = Counter(day // 100 for day in days)
        return {
            day: PartitionMetadata(data_dirs[day // 100], days_per_month[day // 100])
            for day in days
        }

    def _contents(self) -> dict[int, PartitionMetadata]:
        version_dir = filesystem.get_latest_version_dir(self.spark, self.path)
        if version_dir is None:
            return {}
        manifest = json.loads(
            filesystem.read_text_file(self.spark, f"{version_dir}/{MANIFEST_FILE}")
        )
        if "parts" not in manifest:
            raise ValueError(
                f"{self.path} was written by version 0.1; import its logs anew."
            )
        return {
            int(partition): PartitionMetadata(*fields)
            for partition, fields in manifest["parts"].items()
        }

    def _folders(self, version_dir: str) -> dict[int, str]:
        """Map a version's partition values to its data directories, relative to the table path."""
        relative_path = version_dir.removeprefix(f"{self.path}/")
        names = (
            name
            for name in filesystem.list_names(self.spark, version_dir)
            if "=" in name
        )
        return {
            int(name.partition("=")[2]): f"{relative_path}/{name}" for name in names
        }


@dataclass(frozen=True)
class AppendOnlyLog:
    """An append-only Parquet log. A missing directory is treated as an empty log.

    ``section`` maps each row to a time or ID range, and must be equal for rows with the same key.
    Writes are indexed by section, so an append scans only the sections of the incoming rows and
    its cost does not grow with the size of the log.
    """

    spark: SparkSession
    path: str
    schema: schemas.Schema
    keys: Sequence[str] = ()
    section: Callable[[], Column] = lambda: lit("all")

    def exists(self) -> bool:
        """Return whether the log has a committed write."""
        return filesystem.exists(self.spark, f"{self.path}/{COMMIT_MARKER}")

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self._read_writes(
            filesystem.list_names(self.spark, f"{self.path}/{COMMIT_MARKER}")
        )

    def create(self, df: DataFrame) -> None:
        """Create the log from ``df``, including duplicates, if it does not exist."""
        if not self.exists():
            self._write(df, self._sections_of(df))

    def append_new(self, df: DataFrame) -> None:
        """Append only the rows whose key is not yet in the log, so that reruns are idempotent."""
        df = materialize(df)
        sections = self._sections_of(df)
        if write_ids := self._writes_in(sections):
            df = materialize(
                df.join(self._read_writes(write_ids), list(self.keys), "left_anti")
            )
            sections = self._sections_of(df)
        if sections:
            self._write(df.hint("rebalance"), sections)

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch, skipping replays. Assumes a single stream writes to this log."""
        sections = [f"batch-{batch_id}"]
        if not self._writes_in(sections):
            self._write(df, sections)

    def _sections_of(self, df: DataFrame) -> list[str]:
        return [str(name) for (name,) in df.select(self.section()).distinct().collect()]

    def _writes_in(self, sections: Iterable[str]) -> list[str]:
        listings = (
            filesystem.list_names(self.spark, f"{self.path}/sections/{s}")
            for s in sections
        )
        return [
            write_id
            for write_id in sorted(set().union(*listings))
            if filesystem.exists(self.spark, f"{self.path}/{COMMIT_MARKER}/{write_id}")
        ]

    def _read_writes(self, write_ids: Iterable[str]) -> DataFrame:
        return _read_parquet(
            self.spark,
            self.schema,
            [f"{self.path}/writes/{write_id}" for write_id in write_ids],
        )

    def _write(self, df: DataFrame, sections: Iterable[str]) -> None:
        write_id = uuid.uuid4().hex
        schemas.conform_to_schema(df, self.schema).write.parquet(
            f"{self.path}/writes/{write_id}"
        )
        for section in sections:
            filesystem.write_note(
                self.spark, f"{self.path}/sections/{section}/{write_id}", ""
            )
        filesystem.write_note(self.spark, f"{self.path}/{COMMIT_MARKER}/{write_id}", "")


def _read_parquet(
    spark: SparkSession, schema: schemas.Schema, paths: Sequence[str]
) -> DataFrame:
    if not paths:
        return schemas.create_empty_df(spark, schema)
    return spark.read.schema(schemas.to_ddl(schema)).parquet(*paths)


def _day_number_range(start: dt.date | None, end: dt.date | None) -> range:
    """Return the ``yyyyMMdd`` key range for an inclusive date range; ``None`` means unbounded."""

    def to_date_key(day: dt.date) -> int:
        return day.year * 10_000 + day.month * 100 + day.day

    return range(
        to_date_key(start) if start else 0, to_date_key(end or dt.date.max) + 1
    )
