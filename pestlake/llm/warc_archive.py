"""A content-addressed archive of WARC records.

Crawls often fetch duplicate content. The archive consists of two Parquet tables: `payloads` stores
each distinct payload once, keyed by its SHA-256 digest, and `headers` stores the exact bytes that
precede each record's payload. Joining them reconstructs the records byte for byte. `payloads` is
bucketed by digest, so the join shuffles only the headers.

A record consists of its `head` (the WARC and HTTP headers), its `payload` and two CRLFs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pestlake.operators.lookups import salted_join
from pestlake.runtime import ScratchStorage
from pestlake.sources.store import Store, Table

# Target number of records with the same payload to reconstruct per task.
RECORDS_PER_SHARD = 256

PAYLOADS = Table(
    "payloads",
    {
        "address": "string",
        "sha1": "string",
        "unambiguous": "boolean",
        "payload_bytes": "bigint",
        "first": "struct<page_id: bigint, head: binary>",
        "shares": "bigint",
        "payload": "binary",
    },
    key=("address",),
    bucket_by=("address",),
)
HEADERS = Table(
    "headers",
    {
        "page_id": "bigint",
        "address": "string",
        "share": "bigint",
        "head": "binary",
        "refers_to": "bigint",
        "revisit_head": "binary",
    },
)

# WARC 1.1 format constants and the base32 alphabets used to encode digests.
_LINE_END = "\r\n"
_BLANK_LINE = "\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_BASE32_HEX = "0123456789ABCDEFGHIJKLMNOPQRSTUV"


class DigestMismatchError(RuntimeError):
    """Raised when different payloads have the same SHA-256 content address."""


def build_response_records(
    pages: DataFrame, fetched_at: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """Build response records (`page_id`, `head`, `payload`) from `page_id`, `url` and `html`.

    A null `html` becomes an empty payload and a null `url` becomes 'about:blank'. Line breaks in
    URLs are percent-encoded. The record ID is derived from the page, so output is deterministic.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit("about:blank"))
    for character, escape in {"\r": "%0D", "\n": "%0A"}.items():
        url = F.replace(url, F.lit(character), F.lit(escape))
    normalized_df = pages.select(
        F.col("page_id").cast("long"),
        url.alias("url"),
        F.coalesce(F.col("html").cast("string").cast("binary"), F.lit(b"")).alias(
            "payload"
        ),
    ).withColumn("sha1", F.sha1("payload"))
    payload_size = F.octet_length("payload")
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": payload_size},
    )
    record_hash = F.md5(
        F.concat_ws(" ", F.col("page_id").cast("string"), "url", "sha1")
    )
    warc_header = _build_header(
        "WARC/1.1",
        {
            "WARC-Type": "response",
            "WARC-Record-ID": F.regexp_replace(
                record_hash,
                "(.{8})(.{4}).(.{3}).(.{3})(.{12})",
                "<urn:uuid:$1-$2-3$3-8$4-$5>",
            ),
            "WARC-Date": fetched_at,
            "WARC-Target-URI": F.col("url"),
            "WARC-Payload-Digest": F.concat(
                F.lit("sha1:"), base32_digest(F.col("sha1"))
            ),
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": F.octet_length(http_header) + payload_size,
        },
    )
    return normalized_df.select(
        "page_id",
        F.concat(warc_header, http_header).cast("binary").alias("head"),
        "payload",
    )


def write_archive(
    records: DataFrame,
    root: str,
    min_revisit_bytes: int = 0,
    *,
    records_per_share: int = RECORDS_PER_SHARD,
) -> None:
    """Overwrite the archive at `root` with `records`, committing both tables atomically.

    Among records sharing a payload of at least `min_revisit_bytes`, those with the lowest `page_id`
    remain responses and the rest become revisits of that page. Smaller payloads are deduplicated
    too, but their records all remain responses. Duplicate rows are preserved, a null `head` or
    `payload` is treated as empty, and rows with a null `page_id` are dropped.

    Raises `DigestMismatchError` without committing if payloads with one address differ in SHA-1.
    """
    spark = records.sparkSession
    store = Store(spark, root)
    hashed_df = (
        records.filter(F.col("page_id").isNotNull())
        .select(
            "page_id",
            *(F.coalesce(c, F.lit(b"")).alias(c) for c in ("head", "payload")),
        )
        .withColumns({"address": F.sha2("payload", 256), "sha1": F.sha1("payload")})
    )
    deduplicated_df = hashed_df.groupBy("address").agg(
        F.min("sha1").alias("sha1"),
        (F.min("sha1") == F.max("sha1")).alias("unambiguous"),
        F.min(F.octet_length("payload")).alias("payload_bytes"),
        F.min(F.struct("page_id", "head")).alias("first"),
        F.ceil(F.count("*") / records_per_share).alias("shares"),
        F.first("payload").alias("payload"),
    )
    payloads = store.replace(PAYLOADS, deduplicated_df)
    if (
        colliding_digest := payloads.filter(~F.col("unambiguous"))
        .agg(F.min("address"))
        .first()[0]
    ):
        raise DigestMismatchError(
            f"different payloads have the SHA-256 digest {colliding_digest}"
        )

    with ScratchStorage(spark) as scratch:
        headers = scratch.save(hashed_df.select("page_id", "address", "head"))
        joined_df = salted_join(
            headers, payloads.drop("payload"), ["address"], "page_id"
        )
        is_revisit = (F.col("page_id") > F.col("first.page_id")) & (
            F.col("payload_bytes") >= min_revisit_bytes
        )
        revisit_header = _build_revisit_header(
            F.col("head"), F.col("first.head"), F.col("sha1")
        )
        columns = {
            "share": F.pmod(F.xxhash64("page_id"), F.col("shares")),
            "refers_to": F.when(is_revisit, F.col("first.page_id")),
            "revisit_head": F.when(is_revisit, revisit_header),
        }
        store.replace(HEADERS, joined_df.withColumns(columns))
    store.commit()


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """Reconstruct all archived records. A missing or corrupt payload fails the query.

    Returns `page_id`, the full `payload`, the byte-exact `original` record, the `record` as stored
    in a deduplicated WARC file (the original, or a revisit without the payload), and `refers_to`,
    the page that a revisit references.
    """
    store = Store(spark, root)
    headers = store.read(HEADERS)
    stored_payloads = store.read(PAYLOADS)
    verified_payload = F.when(
        F.sha2("payload", 256) == F.col("address"), F.col("payload")
    )
    payloads = stored_payloads.select(
        "address", "shares", verified_payload.alias("payload")
    )
    # Most payloads have a single shard, which is joined without shuffling the payload.
    first_shard_df = headers.filter("share = 0").join(
        payloads.hint("merge"), "address", "left"
    )
    replicated_df = payloads.filter("shares > 1").withColumn(
        "share", F.explode(F.sequence(F.lit(1), F.col("shares") - 1))
    )
    extra_shards_df = headers.filter("share > 0").join(
        replicated_df.hint("merge"), ["address", "share"], "left"
    )

    payload_error = F.raise_error(
        F.concat(F.lit("missing or damaged payload "), "address")
    )
    joined_df = first_shard_df.unionByName(extra_shards_df).withColumn(
        "payload", F.coalesce("payload", payload_error)
    )
    terminator = F.lit(_BLANK_LINE.encode())
    original = F.concat("head", "payload", terminator)
    record = F.coalesce(F.concat("revisit_head", terminator), original)
    return joined_df.select(
        "page_id",
        "payload",
        original.alias("original"),
        record.alias("record"),
        "refers_to",
    )


def get_header_field(record: Column, name: str) -> Column:
    """Extract a field from a record's WARC header, or null if it is missing or empty."""
    header = F.substring_index(record.cast("string"), _BLANK_LINE, 1)
    return F.nullif(
        F.regexp_extract(header, rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1), F.lit("")
    )


def base32_digest(sha1: Column) -> Column:
    """Convert a hexadecimal SHA-1 digest to the base32 encoding used in WARC headers."""
    chunks = [
        F.conv(F.substring(sha1, start, 10), 16, 32) for start in range(1, 40, 10)
    ]
    digits = F.concat(*(F.lpad(chunk, 8, "0") for chunk in chunks))
    return F.translate(digits, _BASE32_HEX, _BASE32)


def _build_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Build a header terminated by a blank line, omitting null fields."""
    lines = [
        F.concat(F.lit(f"{name}: "), F.lit(value)) for name, value in fields.items()
    ]
    return F.concat(
        F.concat_ws(_LINE_END, F.lit(first_line), *lines), F.lit(_BLANK_LINE)
    )


def _build_revisit_header(
    header: Column, referenced_header: Column, sha1: Column
) -> Column:
    warc_header_size = F.octet_length(
        F.substring_index(header.cast("string"), _BLANK_LINE, 1)
    )
    http_header = F.substr(header, warc_header_size + len(_BLANK_LINE) + 1)
    copied_fields = ("WARC-Record-ID", "WARC-Date", "WARC-Target-URI", "Content-Type")
    warc_header = _build_header(
        "WARC/1.1",
        {
            "WARC-Type": "revisit",
            **{name: get_header_field(header, name) for name in copied_fields},
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": get_header_field(referenced_header, "WARC-Record-ID"),
            "WARC-Refers-To-Date": get_header_field(referenced_header, "WARC-Date"),
            "WARC-Refers-To-Target-URI": get_header_field(
                referenced_header, "WARC-Target-URI"
            ),
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), base32_digest(sha1)),
            "Content-Length": F.octet_length(http_header),
        },
    )
    return F.concat(warc_header.cast("binary"), http_header)
