"""Parse files that each contain one JSON array into one row per element.

These functions take a DataFrame of files with at least `source_file` and `body` columns, so they
work the same way on a directory, a stream or files archived in a table.

Files are parsed with native Spark expressions where possible. Any file that those cannot fully
parse falls back to `json_scan`, which produces the same output, so an unusual element never causes
other elements to be altered or dropped.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pestlake.sources.json_scan import member_value, prefilter_array_text, scan_array

SUFFIX = ".json"
UNREADABLE_POS = -1

# Extract each element's raw text from the file, since re-serializing would reformat numbers.
# The regex runs only on files known to be valid JSON, so it only needs to balance brackets.
_PATTERN_DEPTH = 12
_STRING = r'"[^"\\]*(?:\\.[^"\\]*)*+"'
_FLAT = rf'{_STRING}|[^"\[\]{{}}]+'
_NESTED = reduce(
    lambda inner, _: rf"[\[{{](?:{_FLAT}|{inner})*+[\]}}]",
    range(_PATTERN_DEPTH),
    "(?!)",
)
_NEXT_ELEMENT = rf"\G\s*+[\[,]\s*+({_NESTED}|{_STRING}|[\w.+-]+)"


def is_batch_file() -> Column:
    """Check whether the file has the batch suffix; '.json.tmp' and '.JSON' do not match."""
    return F.col("source_file").endswith(SUFFIX)


def _parse_items(files: DataFrame, item_type: str) -> DataFrame:
    """Add each batch file's elements as `_items`; null unless Spark parses it as one JSON array.

    Spark's parser stops after the first value and ignores trailing text. Wrapping the body in an
    array, followed by its hash as a sentinel, verifies that it contains exactly one value.
    """
    sentinel = F.xxhash64("body")
    wrapped = F.concat(
        F.lit("["),
        prefilter_array_text(F.col("body")),
        F.lit(","),
        sentinel,
        F.lit("]"),
    )
    is_single_value = F.try_variant_get("_items", "$[1]", "bigint") == sentinel
    items = F.try_variant_get("_items", "$[0]", f"array<{item_type}>")
    parsed_df = files.filter(is_batch_file()).withColumn(
        "_items", F.try_parse_json(wrapped)
    )
    return parsed_df.withColumn("_items", F.when(is_single_value, items))


def _extract_scanned_fields(element: Column) -> Column:
    return F.transform_values(
        element["members"], lambda _, member: member_value(member)
    )


def read_elements(files: DataFrame, *, with_raw: bool = False) -> DataFrame:
    """Explode each batch file into one row per array element, keeping the file's other columns.

    `pos` is zero-based. `fields` maps an object's keys to VARIANT values and is null for non-object
    elements. Every file produces at least one row: `pos` is `UNREADABLE_POS` for an unreadable file
    and null for an empty array. `with_raw` adds `raw`, the element's text or the unreadable body.
    """
    passthrough_cols = [name for name in files.columns if name != "body"]
    parsed_df = _parse_items(files, "map<string,variant>")
    needs_fallback = F.isnull("_items")
    arrays = {
        "fields": F.coalesce(F.transform("_scanned", _extract_scanned_fields), "_items")
    }
    is_unreadable = F.col("_unreadable")
    position = F.when(is_unreadable, UNREADABLE_POS).otherwise(F.col("pos"))
    output_cols = [position.alias("pos"), "col.fields"]
    if with_raw:
        raw_texts = F.when(
            ~needs_fallback, F.regexp_extract_all("body", F.lit(_NEXT_ELEMENT))
        )
        parsed_df = parsed_df.withColumn("_texts", raw_texts)
        needs_fallback |= F.array_size("_texts") != F.array_size("_items")
        arrays["raw"] = F.coalesce("_scanned.raw", "_texts")
        output_cols.append(
            F.coalesce("col.raw", F.when(is_unreadable, F.col("body"))).alias("raw")
        )
    return (
        parsed_df.withColumn("body", F.when(needs_fallback, F.col("body")))
        .withColumn("_scanned", scan_array(F.col("body")))
        .withColumn("_unreadable", F.isnull("_items") & F.isnull("_scanned"))
        .withColumns({**arrays, "body": F.make_valid_utf8("body")})
        .select(
            *passthrough_cols,
            "body",
            "_unreadable",
            F.posexplode_outer(F.arrays_zip(*arrays)),
        )
        .select(*passthrough_cols, *output_cols)
    )


def is_element() -> Column:
    """Check that a `read_elements` row is not the placeholder for an empty array."""
    return F.col("pos").isNotNull()


def is_first_row_of_file() -> Column:
    """Check whether a `read_elements` row is its file's first. Matches exactly one row per file."""
    return F.zeroifnull("pos") <= 0


def read_json_batches(files: DataFrame) -> DataFrame:
    """Return each element with its source file, position, `kind`, key count and raw text."""
    kind = (
        F.when(F.col("pos") == UNREADABLE_POS, "unreadable")
        .when(F.col("fields").isNotNull(), "object")
        .otherwise("other")
    )
    elements_df = read_elements(files, with_raw=True).filter(is_element())
    key_count = F.array_size(F.map_keys("fields"))
    return elements_df.select(
        "source_file", "pos", kind.alias("kind"), key_count.alias("n_keys"), "raw"
    )


def count_elements(files: DataFrame) -> DataFrame:
    """Replace each batch file's `body` with an `elements` count, which is null if unreadable."""
    scanned = scan_array(F.when(F.isnull("_items"), F.col("body")))
    count = F.coalesce(F.array_size("_items"), F.array_size(scanned))
    return (
        _parse_items(files, "boolean")
        .withColumn("elements", count)
        .drop("body", "_items")
    )


def collect_json_array(position: Column, element: Column) -> Column:
    """Aggregate non-null JSON strings into an array sorted by position. It must fit in one file."""
    indexed_element = F.when(
        element.isNotNull(), F.struct(position, element.alias("text"))
    )
    sorted_elements = F.sort_array(F.collect_list(indexed_element))
    return F.concat(
        F.lit("["), F.array_join(sorted_elements["text"], ",\n"), F.lit("]")
    )
