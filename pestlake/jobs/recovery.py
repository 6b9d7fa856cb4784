"""Recover records by replaying a bronze date range or reprocessing quarantined records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pestlake.jobs.silver import LINEAGE, SILVER, merge_records, stage_merge
from pestlake.operators.validation import (
    is_accepted,
    filter_without_pushdown,
    validate_records,
)
from pestlake.runtime import ScratchStorage
from pestlake.schemas import RECORD
from pestlake.sources.bronze import LandingFolder
from pestlake.sources.files import read_files
from pestlake.sources.json_batches import read_elements
from pestlake.sources.json_scan import member_value
from pestlake.sources.quarantine import (
    read_quarantine,
    rejected_members,
    write_quarantine,
)
from pestlake.sources.store import Store

# String fields that the source sometimes sends as unquoted integers.
_NUMERIC_TEXT_FIELDS = ("zip_code", "community_board")


def replay_bronze_days(
    spark: SparkSession, source: LandingFolder, target: str
) -> DataFrame:
    """Build a separate silver table at `target` from the date partitions selected by `source`.

    Partitions outside the range are never listed. The table is overwritten, so it depends only on
    that range. Returns the table with each row's source file and position.
    """
    validated = validate_records(
        read_elements(read_files(source.listing(spark), source.root))
    )
    store = Store(spark, target)
    store.truncate(SILVER)
    replayed = stage_merge(
        store, filter_without_pushdown(validated, is_accepted()), ["arrival", "pos"]
    )
    store.commit()
    return replayed


def _repair_field(key: Column, member: Column) -> Column:
    text = F.replace(member["text"], F.lit("\0"))
    iso_date = F.regexp_replace(text, r"\A(\d\d)/(\d\d)/(\d{4})\z", "$3-$1-$2")
    # Match the raw JSON literal so that integers of any size are detected.
    is_integer = member["raw"].rlike(r"\A-?\d++\z")
    digits = F.when(member["raw"] == "-0", "0").otherwise(member["raw"])
    repaired = (
        F.when(key == "inspection_date", iso_date)
        .when(key.isin(*_NUMERIC_TEXT_FIELDS) & is_integer, digits)
        .otherwise(text)
    )
    return member_value(member.withField("text", repaired))


def repair_rejects(rejects: DataFrame) -> DataFrame:
    """Repair three common data errors in quarantined records and revalidate them.

    Converts integer ZIP codes and community boards to strings, strips U+0000 from strings, and
    converts MM/DD/YYYY inspection dates to ISO format. `raw` is left unchanged.
    """
    repaired = F.transform_values(rejected_members(), _repair_field).alias("fields")
    return validate_records(rejects.select(*LINEAGE, "raw", repaired))


def replay_quarantine(spark: SparkSession, error_folder: str, silver: str) -> DataFrame:
    """Merge repairable rejects into silver and leave the rest in quarantine.

    Returns every reject with a `recovered` flag and, if recovered, its cleaned fields. Records are
    merged in file name and position order, and leave quarantine only after silver is committed.
    """
    validated = ScratchStorage(spark).save(
        repair_rejects(read_quarantine(spark, error_folder))
    )
    merge_records(validated.filter(is_accepted()), silver, list(LINEAGE))
    write_quarantine(validated, error_folder)
    is_recovered = is_accepted()
    fields = [F.when(is_recovered, F.col(name)).alias(name) for name in RECORD]
    return validated.select(
        *LINEAGE, is_recovered.alias("recovered"), "failed_fields", *fields
    )
