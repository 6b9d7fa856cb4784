"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages but
the last return the `documents` schema and drop any extra columns. Empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestlake.llm.jaccard_join import join_similar_documents
from pestlake.llm.packing import pack_documents
from pestlake.llm.perplexity_filter import classify_by_perplexity, get_trusted_ids
from pestlake.llm.queries import SEQUENCE_END_ID, TOKENIZER, read_corpus_table
from pestlake.llm.secret_scan import scan_secrets
from pestlake.llm.substring_dedup import remove_duplicate_passages
from pestlake.llm.tokenizing import resolve_tokenizer_path
from pestlake.runtime import ScratchStorage, scratch_scope

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
_PASSTHROUGH_COLUMNS = ["lang", "source"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by perplexity, using those labelled as good as the reference set.

    Documents with no words or a null id are dropped. Rows sharing an id are kept or dropped
    together. A null language is treated as a separate language.
    """
    trusted_ids = get_trusted_ids(read_corpus_table(spark, sf_dir, "labels"))
    accepted = classify_by_perplexity(docs, trusted_ids).filter("kept")
    return docs.select(DOCUMENT_COLUMNS).join(
        accepted.select("doc_id"), "doc_id", "left_semi"
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    If several rows share that id, the one whose text sorts last is kept. Documents with no words
    form singleton clusters, and rows with a null id are dropped.
    """
    canonical = join_similar_documents(docs).members.filter("doc_id = component_id")
    retained = docs.select(DOCUMENT_COLUMNS).join(
        canonical.select("doc_id"), "doc_id", "left_semi"
    )
    max_row = F.max(F.struct(*DOCUMENT_COLUMNS[1:])).alias("row")
    return retained.groupBy("doc_id").agg(max_row).select("doc_id", "row.*")


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, and drop fully duplicated documents.

    Null and blank texts pass through unchanged, duplicate rows get the same edits, and rows with a
    null id are dropped.
    """
    deduplicated = remove_duplicate_passages(docs, carry=_PASSTHROUGH_COLUMNS)
    return _to_document_schema(
        deduplicated.filter("n_removed = 0 OR n_removed < n_words")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. No rows are dropped, and null text stays null."""
    return _to_document_schema(scan_secrets(docs, carry=_PASSTHROUGH_COLUMNS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and return each chunk's token ids and position in a packed sequence."""
    chunks = pack_documents(docs, resolve_tokenizer_path(TOKENIZER), SEQUENCE_END_ID)
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("jaccard_near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output."""
    docs = read_corpus_table(spark, sf_dir)
    scratch = None
    for _, stage in STAGES:
        previous_scratch = scratch
        scratch = ScratchStorage(spark)
        with scratch_scope():
            docs = scratch.save(stage(spark, docs, sf_dir))
        if previous_scratch:
            previous_scratch.release()
    return docs


def _to_document_schema(df: DataFrame) -> DataFrame:
    return df.withColumn("n_chars", F.length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )
