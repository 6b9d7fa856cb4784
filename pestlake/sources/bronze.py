"""The bronze layer: raw source records stored as JSON array files, partitioned by day."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pestlake.functions.times import LOSSLESS_JSON
from pestlake.operators.cursors import PAGE_SIZE, cursor_position, paginate
from pestlake.runtime import parallelism
from pestlake.schemas import KEY, SYSTEM_KEYS, Columns, ddl
from pestlake.sources.files import (
    FINGERPRINT_COLUMNS,
    list_files,
    read_files,
    save_files,
    list_subfolders,
    write_files,
)
from pestlake.sources.json_batches import SUFFIX, is_batch_file, collect_json_array

# The bronze partition layout, and the depth of its month partitions below the root.
DAY_FOLDER_FORMAT = "raw/year=%04d/month=%02d/day=%02d"
MONTH_DEPTH = 3


def day_folder(day: Column) -> Column:
    """The folder of a date or timestamp, such as 'raw/year=2025/month=03/day=07'."""
    return F.format_string(DAY_FOLDER_FORMAT, F.year(day), F.month(day), F.day(day))


def to_source_json(fields: Sequence[str]) -> Column:
    """Serialize a record as a JSON object in the source feed's format.

    Null fields are omitted, except for the system timestamps, whose keys silver requires.
    """
    timestamp_cols = [
        F.col(name).alias(key) for name, key in SYSTEM_KEYS.items() if name != KEY
    ]
    data_fields = [name for name in fields if name not in SYSTEM_KEYS]
    head = F.to_json(
        F.struct(*timestamp_cols), {**LOSSLESS_JSON, "ignoreNullFields": "false"}
    )
    tail = F.to_json(
        F.struct(F.col(KEY).alias(SYSTEM_KEYS[KEY]), *data_fields),
        {**LOSSLESS_JSON, "ignoreNullFields": "true"},
    )
    return F.concat(F.rtrim(head, F.lit("}")), F.lit(","), F.ltrim(tail, F.lit("{")))


def to_source_fields(fields: Sequence[str]) -> Column:
    """Convert a source record to a `fields` map for validation, avoiding a JSON round trip."""
    values = {
        SYSTEM_KEYS.get(name, name): F.col(name).cast("string") for name in fields
    }
    entries = [
        (F.lit(key), F.coalesce(value.cast("variant"), F.parse_json(F.lit("null"))))
        for key, value in values.items()
    ]
    return F.create_map(*chain.from_iterable(entries))


def write_bronze(
    df: DataFrame,
    root: str,
    page_size: int = PAGE_SIZE,
    *,
    cursor_column: str = "created_at",
    group: Sequence[str] = ("feed",),
    run: int = 0,
    row_count: int | None = None,
) -> DataFrame:
    """Paginate the backlog in `df` by `group` and write one file per page.

    Files are written lazily, when the result is evaluated. The result contains each file's `feed`,
    `path`, `records` count, `last` cursor position and fingerprint.

    File names encode the last cursor position, `run` and page number, and sort in page order. A
    retried page therefore overwrites its own file even if records were edited in between, while a
    page re-read by a later run never overwrites a file that silver may already have loaded.
    """
    record_json = to_source_json([name for name in df.columns if name not in group])
    pages_df = (
        paginate(
            df, page_size, cursor_column=cursor_column, group=group, row_count=row_count
        )
        # Serialize after the last shuffle, because rows are smaller than their JSON.
        .repartition(parallelism(df.sparkSession), "page", *group)
        .select(
            "page",
            *group,
            "pos",
            cursor_position(cursor_column).alias("last"),
            record_json.alias("json"),
        )
        .groupBy("page", *group)
        .agg(
            F.count("*").alias("records"),
            F.max("last").alias("last"),
            collect_json_array(F.col("pos"), F.col("json")).alias("body"),
        )
    )
    last_time = F.col("last.time")
    path = F.format_string(
        f"feed=%s/%s/batch_%sT%02d_%02d_%09.6fZ_{run:08d}_%012d_%016x{SUFFIX}",
        F.url_encode("feed"),
        day_folder(last_time),
        last_time.cast("date").cast("string"),
        F.hour(last_time),
        F.minute(last_time),
        F.extract(F.lit("second"), last_time).cast("double"),
        "page",
        F.xxhash64("last.id"),
    )
    return write_files(
        pages_df.select("feed", path.alias("path"), "records", "last", "body"), root
    )


def _extract_filename_number(group: int) -> Column:
    return F.regexp_extract("path", r"Z_(\d+)_(\d+)_[^/]*$", group).try_cast("bigint")


@dataclass(frozen=True)
class PartitionedFeedSource:
    """Reader for `write_bronze` output: `feed=<name>/raw/year=*/month=*/day=*/batch_*.json`.

    If `landed` is set to the result of `write_bronze`, those files are used and directory listing
    is skipped.
    """

    root: str
    landed: DataFrame | None = None

    def listing(self, spark: SparkSession) -> DataFrame:
        """List the batch files with their `run` and an `arrival` key ordered by feed and page."""
        files_df = self.landed
        if files_df is None:
            month_dirs = list_subfolders(spark, self.root, MONTH_DEPTH + 1)
            files_df = list_files(spark, self.root, month_dirs, recursive=True)
        feed = F.url_decode(F.regexp_extract("path", "^feed=([^/]*)/", 1))
        arrival = F.struct(
            feed.alias("feed"), F.substring_index("path", "/", -1).alias("name")
        )
        return files_df.select(
            "path",
            *FINGERPRINT_COLUMNS,
            F.col("path").alias("source_file"),
            _extract_filename_number(1).alias("run"),
            arrival.alias("arrival"),
        ).filter(is_batch_file())

    def pages(self, spark: SparkSession, columns: Columns) -> DataFrame:
        """Read each file's `feed`, `folder`, per-run `page` and `records` parsed as `columns`."""
        source_schema = {
            SYSTEM_KEYS.get(name, name): dtype for name, dtype in columns.items()
        }
        options = {**LOSSLESS_JSON, "mode": "FAILFAST"}
        records = F.from_json("body", f"array<struct<{ddl(source_schema)}>>", options)
        return read_files(self.listing(spark), self.root).select(
            "arrival.feed",
            F.regexp_extract("source_file", "^[^/]*/(.*)/", 1).alias("folder"),
            _extract_filename_number(2).alias("page"),
            records.cast(f"array<struct<{ddl(columns)}>>").alias("records"),
        )

    def records(self, spark: SparkSession, columns: Columns) -> DataFrame:
        """Read each landed record's location (`feed`, `folder`, `page`, `pos`) and `columns`."""
        page_cols = ("feed", "folder", "page")
        exploded_df = self.pages(spark, columns).select(
            *page_cols, F.posexplode_outer("records")
        )
        return exploded_df.select(*page_cols, "pos", "col.*")


@dataclass(frozen=True)
class LandingFolder:
    """A landing directory for batch files. Subdirectories are ignored by default.

    Files are ordered by modification time, then name. Copying files loses their timestamps, so a
    `landing_log` of `source_file` and `landed_at` can override them. If `days` is set to an
    inclusive date range, the matching day partitions under the root are listed instead. If `found`
    is set to rows from `list_files`, only those files are used.
    """

    root: str
    landing_log: DataFrame | None = None
    days: tuple[date, date] | None = None
    found: DataFrame | None = None

    def listing(self, spark: SparkSession) -> DataFrame:
        """List the batch files, identified by file name, with an `arrival` struct as sort key."""
        listing_df = self.found
        if listing_df is None:
            listing_df = list_files(spark, self.root, self._folders(spark))
        filename = F.substring_index("path", "/", -1)
        files_df = listing_df.withColumn("source_file", filename).filter(
            is_batch_file()
        )
        landed_at = F.col("modified_at")
        if self.landing_log is not None:
            files_df = files_df.join(
                self.landing_log.select("source_file", "landed_at"),
                "source_file",
                "left",
            )
            landed_at = F.coalesce("landed_at", landed_at)
        arrival = F.struct(landed_at.alias("landed_at"), "source_file", "path")
        return files_df.withColumn("arrival", arrival).drop("landed_at")

    def dated_listing(self, spark: SparkSession) -> DataFrame:
        """List the `path`, `source_file`, `batch_day` and `landed_at` of each batch file.

        For files outside a day partition, `batch_day` falls back to the landing date.
        """
        partition_path = F.regexp_substr(
            "path", F.lit(r"year=\d{4}/month=\d\d/day=\d\d")
        )
        partition_date = F.to_date(partition_path, "'year='yyyy'/month='MM'/day='dd")
        day = F.coalesce(partition_date, F.col("arrival.landed_at").cast("date")).alias(
            "batch_day"
        )
        return self.listing(spark).select(
            "path", "source_file", day, "arrival.landed_at"
        )

    def files(self, spark: SparkSession) -> DataFrame:
        """Return `dated_listing` with `body` instead of `path`, as the bronze reports expect."""
        return read_files(self.dated_listing(spark), self.root).drop("path")

    def _folders(self, spark: SparkSession) -> list[str]:
        if self.days is None:
            return [""]
        start_dir, end_dir = (
            DAY_FOLDER_FORMAT % (day.year, day.month, day.day) for day in self.days
        )
        month_dirs = list_subfolders(spark, self.root, MONTH_DEPTH)
        candidate_dirs = (
            f"{month}/day={day:02d}" for month in month_dirs for day in range(1, 32)
        )
        return [
            day_dir for day_dir in candidate_dirs if start_dir <= day_dir <= end_dir
        ]


def restore_files(archive: DataFrame, root: str, *, by_day: bool = False) -> None:
    """Restore a table of archived bronze files to `root`, optionally partitioned by day."""
    filename = F.col("source_file")
    path = (
        F.concat_ws("/", day_folder(F.col("batch_day")), filename)
        if by_day
        else filename
    )
    save_files(archive.select(path.alias("path"), "body"), root)
