"""Compact each day's small bronze files into full pages without modifying any records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pestlake.operators.cursors import PAGE_SIZE, get_page_position
from pestlake.operators.ordered import SlicedWindow, total
from pestlake.runtime import ScratchStorage, parallelism
from pestlake.sources.bronze import MONTH_DEPTH, LandingFolder, day_folder
from pestlake.sources.files import (
    list_files,
    read_files,
    save_files,
    list_subfolders,
    write_files,
)
from pestlake.sources.json_batches import (
    SUFFIX,
    count_elements,
    collect_json_array,
    read_elements,
)

_PAGE_PATH_TEMPLATE = f"%s/page_%012d{SUFFIX}"


class CompactionMismatchError(RuntimeError):
    """Raised when a day's compacted and original files have different element counts."""


def compact_bronze(
    spark: SparkSession, days: LandingFolder, target: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Write the elements in `days` as pages in daily partitions under `target` and verify counts.

    The original files are never modified. They are read twice: once to count their elements, and
    once to shuffle each element directly to its page. Elements keep their raw text and arrival
    order, valid or not; unreadable files are skipped. Returns each element's old position
    (`source_file`, `pos`) and new position (`batch_day`, `page`, `new_pos`).
    """
    # Sort only files, not elements: a file's offset is the number of elements before it that day.
    element_counts = count_elements(read_files(days.dated_listing(spark), days.root))
    source_counts = ScratchStorage(spark).save(element_counts).filter("elements > 0")
    day_window = SlicedWindow.fit(
        source_counts, ["batch_day"], ["landed_at", "source_file"]
    )
    offsets = day_window.add(source_counts, offset=total(F.col("elements"), "before"))
    page, new_pos = get_page_position(F.col("offset") + F.col("pos"), page_size)

    path = F.format_string(_PAGE_PATH_TEMPLATE, day_folder(F.col("batch_day")), "page")
    pages = (
        read_elements(read_files(offsets, days.root), with_raw=True)
        .select("batch_day", page, new_pos.alias("pos"), "raw")
        .repartition(parallelism(spark), "batch_day", "page")
        .groupBy("batch_day", "page")
        .agg(collect_json_array(F.col("pos"), F.col("raw")).alias("body"))
        .select(path.alias("path"), "body")
    )
    with ScratchStorage(spark) as scratch:
        written_files = scratch.save(write_files(pages, target).select("path"))
        _check_counts(source_counts, written_files, target)
        _clear_surplus_pages(written_files, target)

    positions = offsets.withColumn(
        "pos", F.explode(F.sequence(F.lit(0), F.col("elements") - 1))
    )
    return positions.select(
        "source_file", "pos", "batch_day", page, new_pos.alias("new_pos")
    )


def _folder() -> Column:
    return F.regexp_extract("path", "^(.*)/", 1).alias("folder")


def _check_counts(
    source_counts: DataFrame, written_files: DataFrame, target: str
) -> None:
    target_counts = count_elements(
        read_files(written_files.withColumn("source_file", F.col("path")), target)
    )
    expected = source_counts.select(
        day_folder(F.col("batch_day")).alias("folder"), "elements"
    )
    negated_actual = target_counts.select(_folder(), -F.col("elements"))
    count_diffs = (
        expected.union(negated_actual)
        .groupBy("folder")
        .agg(F.sum("elements").alias("missing"))
    )
    if mismatch := count_diffs.filter("missing != 0").first():
        raise CompactionMismatchError(
            f"{target}/{mismatch.folder} lacks {mismatch.missing} elements"
        )


def _clear_surplus_pages(written_files: DataFrame, target: str) -> None:
    """Empty stale pages from an earlier run if a day now needs fewer, e.g. with larger pages."""
    spark = written_files.sparkSession
    stale_pages = (
        list_files(
            spark, target, list_subfolders(spark, target, MONTH_DEPTH), recursive=True
        )
        .filter(F.col("path").rlike(rf"/page_\d+\{SUFFIX}\z"))
        .select("path", _folder())
        .join(written_files.select(_folder()).distinct(), "folder", "left_semi")
        .join(written_files, "path", "left_anti")
    )
    save_files(stale_pages.withColumn("body", F.lit("[]")), target)
