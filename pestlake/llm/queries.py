"""Queries that run each operator on a data directory, reducing large outputs to digests.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality,
toxic), `embeddings` (vec_id, embedding, label) and `pages` (page_id, url, html). Vocabularies are
loaded from TOKENIZER_DIR. Files are written under `spark.checkpoint.dir`.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pestlake.llm import byte_bpe, secret_scan, token_files, warc_archive
from pestlake.llm.expressions import concat_pieces, extract_words
from pestlake.llm.jaccard_join import join_similar_documents
from pestlake.llm.nn_descent import find_near_duplicates
from pestlake.llm.packing import pack_documents
from pestlake.llm.perplexity_filter import classify_by_perplexity, get_trusted_ids
from pestlake.llm.quality_rules import apply_quality_rules
from pestlake.llm.substring_dedup import remove_duplicate_passages
from pestlake.llm.tokenizing import resolve_tokenizer_path
from pestlake.runtime import ScratchStorage
from pestlake.sources.datasets import table_path

TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
FILE_END_ID = 2
SEQUENCE_END_ID = 0


def load_reference_sql(name: str) -> str:
    """Load a query's DuckDB reference SQL. Only queries fully expressible in SQL have one."""
    return Path(__file__).with_name(f"{name}.sql").read_text("utf-8")


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and removed word counts, and its deduplicated text's digest."""
    deduplicated = remove_duplicate_passages(read_corpus_table(spark, data_dir))
    remaining_words = F.array_join(extract_words(F.col("text")), " ")
    digest = F.sha2(remaining_words, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    ranks = byte_bpe.read_ranks(resolve_tokenizer_path(MULTILINGUAL_RANKS))
    ids = F.col("ids")
    id_bytes = concat_pieces(
        ids, (n.to_bytes(4, "little") for n in range(max(ranks.values()) + 1))
    )
    digests = byte_bpe.encode(read_corpus_table(spark, data_dir), ranks).select(
        "doc_id",
        F.array_size(ids).cast("long").alias("n_tokens"),
        F.sha2(id_bytes, 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(ids, ranks), 256).alias("decoded_sha256"),
    )
    return ScratchStorage(spark).save(digests)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC and read back each payload's size, digest and revisit target."""
    output_dir = ScratchStorage(spark).new_folder()
    pages = read_corpus_table(spark, data_dir, "pages")
    warc_archive.write_archive(warc_archive.build_response_records(pages), output_dir)
    return (
        warc_archive.read_archive(spark, output_dir)
        .select(
            "page_id",
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            F.sha1("payload").alias("sha1"),
            warc_archive.base32_digest(F.col("sha1")).alias("payload_digest"),
            warc_archive.get_header_field(F.col("record"), "WARC-Type").alias(
                "record_type"
            ),
            "refers_to",
        )
        .drop("sha1")
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write compressed token files and read back each document's start, length and checksum."""
    output_dir = ScratchStorage(spark).new_folder()
    docs = read_corpus_table(spark, data_dir)
    token_files.write_token_files(
        docs, output_dir, resolve_tokenizer_path(TOKENIZER), FILE_END_ID
    )
    stored_docs = token_files.read_token_files(spark, output_dir)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, boilerplate counts and `kept` flag."""
    return apply_quality_rules(read_corpus_table(spark, data_dir)).drop("text")


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model of trusted text, and its `kept` flag."""
    trusted_ids = get_trusted_ids(read_corpus_table(spark, data_dir, "labels"))
    return classify_by_perplexity(read_corpus_table(spark, data_dir), trusted_ids)


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near duplicates within its label, their group and its `kept` flag."""
    result = find_near_duplicates(read_corpus_table(spark, data_dir, "embeddings"))
    return result.vectors.drop("representative").withColumn(
        "audited_recall", F.lit(result.recall)
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's distinct shingle count and near-duplicate group."""
    members = join_similar_documents(read_corpus_table(spark, data_dir)).members
    return members.select("doc_id", "n_shingles", "component_id")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's token checksum and position in its training sequence."""
    docs = read_corpus_table(spark, data_dir)
    chunks = pack_documents(docs, resolve_tokenizer_path(TOKENIZER), SEQUENCE_END_ID)
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind and the spans of the full matches."""

    def count_secrets(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span["kind"] == kind)
        return F.array_size(matching_spans).cast("long").alias(f"n_{kind}")

    def to_sortable_span(span: Column) -> Column:
        start = F.coalesce(span.match_start, span.start)
        rank = F.array_position(F.lit(list(secret_scan.KINDS)), span.kind)
        return F.struct(
            start, rank, F.concat_ws(":", span.kind, start, span.end).alias("place")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_span))["place"], ","
        )

    base_spans = F.filter("spans", lambda span: span["kind"] != secret_scan.NOVEL)
    return secret_scan.scan_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *map(count_secrets, secret_scan.PATTERNS),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_secrets(secret_scan.NOVEL),
    )
