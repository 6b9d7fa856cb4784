"""Run a job or a query. Exit non-zero on an error, a rejected refresh or a failed check."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestlake.jobs import compaction, gold, recovery
from pestlake.jobs.catch_up import catch_up
from pestlake.jobs.ingest import ingest, landed_pages, seed_cursors
from pestlake.jobs.lake import LakePaths, create_tables, run_daily, run_end_to_end
from pestlake.jobs.resync import resync_silver
from pestlake.jobs.silver import (
    compact_silver,
    create_silver,
    load_silver,
    read_silver,
    audit_silver_keys,
)
from pestlake.operators.cursors import PAGE_SIZE
from pestlake.plans.catalog import discover_plans
from pestlake.runtime import build_session, scratch_scope
from pestlake.sources.bronze import PartitionedFeedSource, LandingFolder
from pestlake.sources.quarantine import explain_rejects, read_quarantine
from pestlake.streaming.landing import stream_load_silver

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], int | None]

_MAX_DISPLAY_ROWS = 50


def _resolve_input_source(
    spark: SparkSession, args: Arguments
) -> LandingFolder | PartitionedFeedSource:
    lake = args.lake
    return (
        landed_pages(spark, lake.bronze, lake.cursors)
        if args.from_bronze
        else LandingFolder(lake.inbox)
    )


def _resolve_archive_path(args: Arguments) -> str | None:
    if args.archive and getattr(args, "from_bronze", False):
        raise SystemExit("--archive is for the inbox; pages stay in bronze")
    return args.lake.archive if args.archive else None


def _write_or_show(result: DataFrame, args: Arguments) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(_MAX_DISPLAY_ROWS)


def _print_load_summary(file_metrics: DataFrame) -> None:
    sums = [F.zeroifnull(F.sum(name)) for name in ("accepted", "errors")]
    loaded, accepted, errors = file_metrics.agg(F.count("*"), *sums).first()
    print(f"{loaded} files loaded: {accepted} records accepted, {errors} quarantined")


def _print_quality_report(report: gold.QualityReport) -> int:
    if report.all_passed():
        print("All checks passed")
        return 0
    report.checks.filter("NOT passed").show(_MAX_DISPLAY_ROWS, truncate=False)
    return 1


def _init(spark: SparkSession, args: Arguments) -> int:
    """Create any missing tables, optionally seeding them from existing silver rows or cursors."""
    if args.inspections:
        audit = audit_silver_keys(spark.read.parquet(args.inspections))
        if _print_quality_report(gold.QualityReport(audit)):
            return 1
        create_silver(spark, args.lake.silver, args.inspections)
    if args.cursors:
        seed_cursors(spark, args.lake.cursors, args.cursors)
    create_tables(spark, args.lake)
    return 0


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Land each feed's backlog in bronze and advance its cursor."""
    cursors = ingest(
        spark.read.parquet(args.source),
        args.lake.bronze,
        args.lake.cursors,
        args.page_size,
        lookback_days=args.lookback_days,
        cursor_column=args.cursor_column,
    )
    cursors.show(_MAX_DISPLAY_ROWS, truncate=False)


def _load_silver(spark: SparkSession, args: Arguments) -> None:
    """Validate newly landed files and merge them into silver."""
    lake = args.lake
    _print_load_summary(
        load_silver(
            spark,
            _resolve_input_source(spark, args),
            lake.silver,
            lake.errors,
            _resolve_archive_path(args),
        )
    )


def _stream_silver(spark: SparkSession, args: Arguments) -> None:
    """Load the inbox as a file stream, resuming from its checkpoint."""
    lake = args.lake
    inbox = LandingFolder(args.lake.inbox)
    stream_load_silver(
        spark, inbox, lake.silver, lake.errors, args.every, _resolve_archive_path(args)
    )


def _catch_up(spark: SparkSession, args: Arguments) -> None:
    """Backfill bronze and silver in batches, saving progress after each."""
    source = spark.read.parquet(args.source)
    progress = catch_up(source, args.lake, args.page_size, period=args.wave)
    progress.orderBy(F.desc("wave"), "feed").show(_MAX_DISPLAY_ROWS, truncate=False)


def _resync(spark: SparkSession, args: Arguments) -> None:
    """Reconcile silver with a full snapshot of the source, propagating deletes."""
    actions = resync_silver(
        spark.read.parquet(args.source), args.lake.silver, args.lake.errors
    )
    actions.groupBy("action").count().show()


def _explain_rejects(spark: SparkSession, args: Arguments) -> None:
    """List every failed field in the error folder with its reason and value."""
    _write_or_show(explain_rejects(read_quarantine(spark, args.lake.errors)), args)


def _refresh_gold(spark: SparkSession, args: Arguments) -> None:
    """Upsert the three summary tables, preserving ids and groups no longer in silver."""
    silver = read_silver(spark, args.lake.silver)
    for audit in gold.refresh_gold(
        silver, args.lake.gold, drop_undated=not args.strict
    ):
        print(f"{audit.gold_table}: {audit.candidate_rows} rows refreshed")


def _rebuild_gold(spark: SparkSession, args: Arguments) -> None:
    """Rebuild and overwrite the three summary tables."""
    gold.rebuild_gold(spark, args.lake.silver, args.lake.gold)


def _check_gold(spark: SparkSession, args: Arguments) -> int:
    """Run the declared data quality checks on the stored summary tables."""
    tables = gold.REFRESHED_TABLES if args.refreshed else gold.REBUILT_TABLES
    return _print_quality_report(gold.check_gold(spark, args.lake.gold, tables))


def _daily(spark: SparkSession, args: Arguments) -> None:
    """Load silver and, if that succeeds, refresh gold."""
    _print_load_summary(
        run_daily(
            spark,
            args.lake,
            inbox=_resolve_input_source(spark, args),
            archive=_resolve_archive_path(args),
        )
    )


def _end_to_end(spark: SparkSession, args: Arguments) -> int:
    """Ingest, load silver, rebuild gold and check it, creating any missing tables."""
    return _print_quality_report(
        run_end_to_end(spark.read.parquet(args.source), args.lake, args.page_size)
    )


def _replay_quarantine(spark: SparkSession, args: Arguments) -> None:
    """Repair quarantined records and merge the recovered ones into silver."""
    revalidated = recovery.replay_quarantine(spark, args.lake.errors, args.lake.silver)
    revalidated.groupBy("recovered", "failed_fields").count().show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _replay_days(spark: SparkSession, args: Arguments) -> None:
    """Build a separate silver table from a range of daily partitions."""
    replayed = recovery.replay_bronze_days(
        spark, LandingFolder(args.tree, days=args.days), args.target
    )
    print(f"{replayed.count()} records replayed")


def _compact_bronze(spark: SparkSession, args: Arguments) -> None:
    """Compact a range of daily partitions into full pages under a new root folder."""
    source = LandingFolder(args.tree, days=args.days)
    moved = compaction.compact_bronze(spark, source, args.target, args.page_size)
    print(f"{moved.count()} records moved")


def _compact_silver(spark: SparkSession, args: Arguments) -> None:
    """Compact silver into a single part to speed up reads."""
    compact_silver(spark, args.lake.silver)


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query plan on a data folder."""
    _write_or_show(discover_plans()[args.name](spark, args.data), args)


_OPTIONS = {
    "--lake": {
        "required": True,
        "type": LakePaths.under,
        "help": "root folder of all layers",
    },
    "--source": {"required": True, "help": "Parquet table of the source's records"},
    "--inspections": {"help": "Parquet table to adopt as silver, in place"},
    "--cursors": {"help": "Parquet table of cursors to start from"},
    "--page-size": {"type": int, "default": PAGE_SIZE, "help": "records per file"},
    "--lookback-days": {
        "type": int,
        "default": 0,
        "help": "days before each cursor to land again",
    },
    "--cursor-column": {
        "choices": ["created_at", "updated_at"],
        "default": "created_at",
    },
    "--from-bronze": {
        "action": "store_true",
        "help": "load what ingest landed, not the inbox",
    },
    "--archive": {
        "action": "store_true",
        "help": "move loaded files to <lake>/archive",
    },
    "--wave": {"choices": ["week", "month", "quarter", "year"], "default": "quarter"},
    "--every": {"help": "keep watching at this interval, such as '1 minute'"},
    "--strict": {
        "action": "store_true",
        "help": "refuse the refresh if a visit has no date",
    },
    "--refreshed": {
        "action": "store_true",
        "help": "check the refreshed, not the rebuilt tables",
    },
    "--tree": {
        "required": True,
        "help": "folder that holds raw/year=YYYY/month=MM/day=DD",
    },
    "--days": {
        "required": True,
        "nargs": 2,
        "type": date.fromisoformat,
        "help": "first and last",
    },
    "--target": {"required": True, "help": "folder to write to"},
    "name": {
        "choices": sorted(discover_plans()),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "--data": {"required": True, "help": "folder of the input tables"},
    "--output": {
        "help": "new folder for the whole result, instead of showing its first rows"
    },
}

_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {
    "init": (_init, ["--lake", "--inspections", "--cursors"]),
    "ingest": (
        _ingest,
        ["--lake", "--source", "--page-size", "--lookback-days", "--cursor-column"],
    ),
    "load-silver": (_load_silver, ["--lake", "--from-bronze", "--archive"]),
    "stream-silver": (_stream_silver, ["--lake", "--every", "--archive"]),
    "catch-up": (_catch_up, ["--lake", "--source", "--page-size", "--wave"]),
    "resync": (_resync, ["--lake", "--source"]),
    "explain-rejects": (_explain_rejects, ["--lake", "--output"]),
    "refresh-gold": (_refresh_gold, ["--lake", "--strict"]),
    "rebuild-gold": (_rebuild_gold, ["--lake"]),
    "check-gold": (_check_gold, ["--lake", "--refreshed"]),
    "daily": (_daily, ["--lake", "--from-bronze", "--archive"]),
    "end-to-end": (_end_to_end, ["--lake", "--source", "--page-size"]),
    "replay-quarantine": (_replay_quarantine, ["--lake"]),
    "replay-days": (_replay_days, ["--tree", "--days", "--target"]),
    "compact-bronze": (
        _compact_bronze,
        ["--tree", "--days", "--target", "--page-size"],
    ),
    "compact-silver": (_compact_silver, ["--lake"]),
    "query": (_query, ["name", "--data", "--output"]),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the command line, run the command and return the exit status."""
    parser = argparse.ArgumentParser(prog="pestlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pestlake").setLevel(logging.INFO)
    try:
        with scratch_scope():
            return (
                args.run(SparkSession.getActiveSession() or build_session(), args) or 0
            )
    except gold.ConstraintViolationError as exc:
        print(f"Refresh refused: {exc}", file=sys.stderr)
        return 1
