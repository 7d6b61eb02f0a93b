"""Parquet table of approaches, with one row per object and date.

The table is partitioned by date, and the files in each partition hold sorted, non-overlapping
ranges of miss distance. Date filters therefore prune partitions, and distance filters skip files
and pages using Parquet statistics, much like a database index.

Concurrent writers are not supported.
"""

import logging
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.dates import date_in
from skyledger.functions.ranges import Range
from skyledger.operators.loads import is_name_too_long, has_null_key, get_latest_per_key
from skyledger.schemas import (
    APPROACH_COLUMNS,
    APPROACH_SCHEMA,
    DATE,
    DISTANCE,
    ID,
    KEY_COLUMNS,
    POSITION,
    POSITION_TYPE,
)
from skyledger.session import session_settings
from skyledger.sources.files import SMALL_WRITE_SETTINGS
from skyledger.sources.tables import table_path
from skyledger.workspace import (
    SharedPath,
    TemporaryFolder,
    cached,
    make_unique_path,
    save,
    make_unique_name,
)

log = logging.getLogger(__name__)

# Staging directory and marker files under the table location. Readers skip names starting with "_".
_STAGING = "_staging"
_READY = "_READY"
_PUBLISHED = "_PUBLISHED"
_KEEPS_POSITIONS = "_KEEPS_POSITIONS"

_CLUSTER_COLUMNS = (DATE, DISTANCE, ID)

_WRITE_SETTINGS = {
    # Needed for externally created tables that lack this table option.
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    **SMALL_WRITE_SETTINGS,
}

# Reading multiple staged files in one task would merge their distance ranges.
_ONE_FILE_PER_TASK_SETTINGS = {"spark.sql.files.openCostInBytes": "8g"}

_HASH_JOIN_LIMIT = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"

_CANDIDATE_SETTINGS = {
    # Without this, even a small DataFrame is cached with the full shuffle partition count.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Prefer hash joins for lookups (e.g. of rejected batches) to avoid a second sort in tasks that
    # already sort by key.
    _HASH_JOIN_LIMIT: "64m",
}

# The upsert's key set grows with its input, so the join must be able to spill.
_MERGE_SETTINGS = {_HASH_JOIN_LIMIT: "0", **SMALL_WRITE_SETTINGS}


class IncompleteUpsertError(RuntimeError):
    """Raised when an upsert may have been applied to only some of its date partitions."""


class ApproachStore(Protocol):
    """Interface for a job's target table, such as an ``ApproachTable`` or a ``DatabaseTable``."""

    def upsert(self, df: DataFrame) -> None:
        """Insert new keys and overwrite existing ones, even with null values.

        ``df`` must have either one row per key or a position column to select the latest row by.
        """

    def read(self) -> DataFrame:
        """Read the eight approach columns of all rows."""

    def read_range(self, date_range: Range, distance_range: Range) -> DataFrame:
        """Read the rows within both the date range and the distance range."""


@dataclass(frozen=True)
class ApproachTable:
    """A catalog table of approaches. Use ``create`` for writing and ``open`` for reading."""

    spark: SparkSession
    name: str
    folder: SharedPath

    @classmethod
    def create(cls, spark: SparkSession, name: str, location: str) -> "ApproachTable":
        """Open the table for writing and complete any interrupted upsert."""
        table = cls.open(spark, name, location)
        table._finish_stopped_upsert()
        return table

    @classmethod
    def open(cls, spark: SparkSession, name: str, location: str) -> "ApproachTable":
        """Open the table, creating it if needed and keeping any existing data at ``location``.

        ``name`` may be database-qualified.
        """
        folder = SharedPath(spark, location)
        if not spark.catalog.tableExists(name):
            folder.make_folder()
            spark.sql(
                f"""CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({APPROACH_SCHEMA})
                    USING parquet OPTIONS (partitionOverwriteMode 'dynamic')
                    PARTITIONED BY ({DATE}) LOCATION :location""",
                args={"name": name, "location": str(folder)},
            )
        elif (actual_location := _get_table_location(spark, name)) != str(folder):
            raise ValueError(
                f"table {name} is stored at {actual_location}, not at {folder}"
            )

        table = cls(spark, name, folder)
        if folder.children():
            spark.catalog.recoverPartitions(name)
        if (folder / _KEEPS_POSITIONS).exists():
            table.keep_positions()
        return table

    @classmethod
    def scratch(
        cls,
        spark: SparkSession,
        seed_df: DataFrame | None = None,
        folder: str | None = None,
    ) -> "ApproachTable":
        """Create a scratch table, optionally seeded with a copy of ``seed_df`` (one row per key).

        If ``folder`` is given, use the ``asteroids`` table in that data directory and seed it only
        if it is empty. Otherwise, create a new table in the shared workspace.
        """
        location = table_path(
            folder or make_unique_path(spark, "approaches"), "asteroids"
        )
        table = cls.create(spark, make_unique_name("approaches"), location)
        if seed_df is not None and folder is None:
            # Skip staging: the table has no readers yet that could see a partial write.
            table._replace_dates(_cluster_rows(seed_df))
        elif seed_df is not None and table.read().isEmpty():
            table.upsert(seed_df)
        return table

    def read(self) -> DataFrame:
        """Read the eight approach columns of the current rows. Fails if an upsert is incomplete."""
        if self._unpublished():
            raise IncompleteUpsertError(
                f"an upsert into {self.name} is running, or must be run again"
            )
        return self.spark.table(self.name).select(*APPROACH_COLUMNS)

    def read_range(self, date_range: Range, distance_range: Range) -> DataFrame:
        """Read the rows within both ranges, using partition pruning and data skipping."""
        return self.read().where(
            date_range.contains(DATE) & distance_range.contains(DISTANCE)
        )

    def keep_positions(self) -> None:
        """Start storing row positions so that late-arriving rows cannot overwrite newer ones."""
        if POSITION not in self.spark.table(self.name).columns:
            (self.folder / _KEEPS_POSITIONS).touch()
            self.spark.sql(
                f"ALTER TABLE IDENTIFIER(:name) ADD COLUMNS ({POSITION} {POSITION_TYPE})",
                args={"name": self.name},
            )

    def upsert(self, df: DataFrame) -> None:
        """Upsert the latest row per key by position. Null values overwrite existing values.

        Only the date partitions in ``df`` are read and rewritten. Constraint violations raise
        ``ValueError`` before anything is written. ``df`` is evaluated once, unless a second pass
        is needed to count violations.

        Partition overwrites are not atomic, so the merged partitions are first written in full to
        a staging directory. If the job is interrupted during the overwrite, ``read`` fails until
        the next writer completes the upsert from the staged data.
        """
        self._finish_stopped_upsert()
        default_position = (
            F.struct(F.localtimestamp(), F.lit(0), F.lit(0))
            .cast(POSITION_TYPE)
            .alias(POSITION)
        )
        incoming = df.select(
            *APPROACH_COLUMNS, POSITION if POSITION in df.columns else default_position
        )
        candidates = self._candidates(incoming)
        with session_settings(self.spark, _CANDIDATE_SETTINGS), cached(candidates):
            if not (affected_dates := self._checked_days(candidates, incoming)):
                return
            staging_dir = TemporaryFolder(self.folder / _STAGING, "upsert")
            with session_settings(self.spark, _MERGE_SETTINGS):
                save(
                    _cluster_rows(self._merged(candidates, affected_dates)),
                    str(staging_dir.path),
                )
        (staging_dir.path / _READY).touch()
        self._publish(staging_dir.path)
        # Delete the marker first so that a partially deleted directory is never published.
        staging_dir.remove(first=_READY)
        log.info("upserted %d dates of %s", len(affected_dates), self.name)

    def _candidates(self, incoming: DataFrame) -> DataFrame:
        """Prepare rows for the merge. Any constraint violation yields a row with a null key.

        The merge reads these rows several times, so they are deduplicated to the latest per key.
        If the table stores positions, deduplication must include existing rows and is deferred
        to the merge.
        """
        columns = self.spark.table(self.name).columns
        # Null the id if the name is too long, so that deduplication cannot hide the violation.
        flagged = incoming.withColumn(
            ID, F.when(is_name_too_long(), None).otherwise(F.col(ID))
        )
        return (flagged if POSITION in columns else get_latest_per_key(flagged)).select(
            *columns
        )

    def _checked_days(self, candidates: DataFrame, incoming: DataFrame) -> set[str]:
        has_violation = F.bool_or(has_null_key()).alias("breached")
        date_checks = (
            candidates.groupBy(F.col(DATE).cast("string").alias("day"))
            .agg(has_violation)
            .collect()
        )
        if any(row.breached for row in date_checks):
            invalid_count = incoming.where(has_null_key() | is_name_too_long()).count()
            raise ValueError(
                f"{invalid_count} rows have a null key or too long a name for {self.name}"
            )
        return {row.day for row in date_checks}

    def _merged(self, candidates: DataFrame, affected_dates: set[str]) -> DataFrame:
        """Merge ``candidates`` with the existing rows and return all rows for ``affected_dates``.

        For a small batch, the existing rows are filtered without a shuffle.
        """
        existing = self.spark.table(self.name).where(date_in(DATE, affected_dates))
        keys = candidates.select(*KEY_COLUMNS)
        latest = candidates
        if POSITION in existing.columns:
            keys = keys.distinct()
            matched = existing.join(keys, list(KEY_COLUMNS), "left_semi")
            latest = get_latest_per_key(candidates.unionByName(matched))
        return existing.join(keys, list(KEY_COLUMNS), "left_anti").unionByName(latest)

    def _unpublished(self) -> list[SharedPath]:
        staging_paths = (
            self.folder / _STAGING / name
            for name in (self.folder / _STAGING).children()
        )
        ready_paths = (path for path in staging_paths if (path / _READY).exists())
        return [path for path in ready_paths if not (path / _PUBLISHED).exists()]

    def _finish_stopped_upsert(self) -> None:
        for staging_path in self._unpublished():
            self._publish(staging_path)
            log.warning(
                "finished a stopped upsert; %s is no longer needed", staging_path
            )

    def _publish(self, staging_path: SharedPath) -> None:
        """Copy staged files into the table without a shuffle, as they are already clustered."""
        staged = self.spark.read.schema(self.spark.table(self.name).schema).parquet(
            str(staging_path)
        )
        with session_settings(self.spark, _ONE_FILE_PER_TASK_SETTINGS):
            self._replace_dates(staged.sortWithinPartitions(*_CLUSTER_COLUMNS))
        (staging_path / _PUBLISHED).touch()

    def _replace_dates(self, df: DataFrame) -> None:
        aligned_df = df.select(*self.spark.table(self.name).columns)
        with session_settings(self.spark, _WRITE_SETTINGS):
            aligned_df.write.insertInto(self.name, overwrite=True)


def _cluster_rows(df: DataFrame) -> DataFrame:
    # Unlike hash partitioning by date, range partitioning spreads a skewed date across tasks.
    return df.repartitionByRange(*_CLUSTER_COLUMNS).sortWithinPartitions(
        *_CLUSTER_COLUMNS
    )


def _get_table_location(spark: SparkSession, name: str) -> str | None:
    details = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", args={"name": name}
    )
    location_row = details.where(F.col("col_name") == "Location").first()
    return location_row and str(SharedPath(spark, location_row.data_type))
