"""A compressed file format for tokenized corpora.

Each file is one block of whole documents that can be decoded independently:

    magic 'PLTK', version, document count, CRC-32 of the token ids    4 + 3 x 4 bytes
    document ids, then token counts                                   8 + 4 bytes per document
    token ids, compressed by `range_coder`
    CRC-32 of all preceding bytes                                     4 bytes

Integers are little-endian. An index table lists each file with the global offset of its first
token. The index is committed last, so orphaned files from failed tasks are never read.
"""

import hashlib
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pestlake.llm.arrays import Batches, build_binary_column, lengths_to_offsets
from pestlake.llm.blocks import select_docs_with_id
from pestlake.llm.range_coder import compress, decompress
from pestlake.llm.tokenizing import broadcast_tokenizer
from pestlake.operators.lookups import lookup_join
from pestlake.runtime import ScratchStorage, parallelism
from pestlake.sources.files import Folder
from pestlake.sources.store import Store, Table

BLOCK_TOKENS = 1 << 22
TASK_BYTES = 60 << 20

INDEX = Table(
    "index",
    {
        "path": "string",
        "start": "bigint",
        "n_tokens": "bigint",
        "first_doc_id": "bigint",
        "last_doc_id": "bigint",
    },
)

_MAGIC, _VERSION = b"PLTK", 1
_HEADER = "<4sIII"
_HEADER_BYTES = struct.calcsize(_HEADER)

Block = tuple[np.ndarray, np.ndarray, np.ndarray]


class CorruptBlockError(ValueError):
    """Raised when a token file fails checksum or header validation."""


def write_token_files(
    docs: DataFrame,
    root: str,
    tokenizer_path: str,
    eos_id: int,
    *,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize `text`, append `eos_id` to each document, and write the tokens in `doc_id` order.

    A null text is treated as empty and produces only `eos_id`. Documents are never split, so a very
    long one produces a larger block. Rows with duplicate ids are all written, ordered by text; rows
    with a null id are dropped. Writing to the same `root` again replaces the index.
    """
    spark = docs.sparkSession
    store = Store(spark, root)
    folder = Folder.at(spark, root)
    get_encoder = broadcast_tokenizer(spark, tokenizer_path)
    input_df = select_docs_with_id(docs).withColumn("text", F.make_valid_utf8("text"))
    text_bytes = input_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = n_cores * (text_bytes // (TASK_BYTES * n_cores) + 1)

    def write_partition(batches: Batches) -> Batches:
        token_offset, range_start = 0, None
        encoded = get_encoder().encode(batches, eos_id)
        for doc_ids, lengths, token_ids in _iter_blocks(encoded, block_tokens):
            range_start = doc_ids[0] if range_start is None else range_start
            body = encode_block(doc_ids, lengths, token_ids)
            path = (
                f"blocks/{doc_ids[0]:020d}-{hashlib.sha256(body).hexdigest()[:16]}.pltk"
            )
            folder.write(path, body)
            entry = {
                "range": range_start,
                "before": token_offset,
                "path": path,
                "n_tokens": len(token_ids),
            }
            entry |= {"first_doc_id": doc_ids[0], "last_doc_id": doc_ids[-1]}
            yield pa.RecordBatch.from_pylist([entry])
            token_offset += len(token_ids)

    sorted_df = input_df.repartitionByRange(
        n_partitions, "doc_id"
    ).sortWithinPartitions("doc_id", "text")
    base_schema = "range long, before long, path string, n_tokens long"
    with ScratchStorage(spark) as scratch:
        files = scratch.save(
            sorted_df.mapInArrow(
                write_partition, f"{base_schema}, first_doc_id long, last_doc_id long"
            )
        )
        # This unpartitioned window processes only one row per task that wrote files.
        partition_offset = F.sum("total").over(Window.orderBy("range")) - F.col("total")
        totals = files.groupBy("range").agg(F.sum("n_tokens").alias("total"))
        offsets = scratch.save(
            totals.select("range", partition_offset.alias("earlier"))
        )
        index_df = lookup_join(files, offsets, ["range"], "path")
        store.replace(
            INDEX, index_df.withColumn("start", F.col("earlier") + F.col("before"))
        )
    store.commit()


def read_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Read one row per document: `doc_id`, global token offset `start`, `n_tokens` and `ids`.

    Token ids are packed as little-endian unsigned 32-bit integers. A corrupt file fails the query.
    """
    folder = Folder.at(spark, root)

    def read_partition(batches: Batches) -> Batches:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            doc_ids, lengths, token_ids = decode_block(folder.read(entry["path"]))
            offsets = lengths_to_offsets(lengths)
            columns = [doc_ids, entry["start"] + offsets[:-1], np.diff(offsets)]
            yield pa.record_batch(
                [*columns, build_binary_column(token_ids, offsets)],
                ["doc_id", "start", "n_tokens", "ids"],
            )

    index_df = Store(spark, root).read(INDEX).repartition(parallelism(spark), "path")
    return index_df.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def encode_block(
    doc_ids: np.ndarray, lengths: np.ndarray, token_ids: np.ndarray
) -> bytes:
    """Serialize document ids, token counts and token ids in the token file format."""
    ids_checksum = zlib.crc32(token_ids.astype("<u4", copy=False))
    header = struct.pack(_HEADER, _MAGIC, _VERSION, len(doc_ids), ids_checksum)
    body = b"".join(
        [header, doc_ids.astype("<i8"), lengths.astype("<u4"), compress(token_ids)]
    )
    return body + struct.pack("<I", zlib.crc32(body))


def decode_block(data: bytes) -> Block:
    """Deserialize a block, verifying the file checksum before decoding and the token ids' after."""
    body, checksum = data[:-4], data[-4:]
    if len(body) < _HEADER_BYTES or checksum != struct.pack("<I", zlib.crc32(body)):
        raise CorruptBlockError("a token file does not match its checksum")
    magic, version, n_docs, ids_checksum = struct.unpack_from(_HEADER, body)
    if (magic, version) != (_MAGIC, _VERSION):
        raise CorruptBlockError("not a token file of a known version")
    doc_ids = np.frombuffer(body, "<i8", n_docs, _HEADER_BYTES)
    lengths = np.frombuffer(body, "<u4", n_docs, _HEADER_BYTES + doc_ids.nbytes)
    token_ids = decompress(body[_HEADER_BYTES + doc_ids.nbytes + lengths.nbytes :])
    if zlib.crc32(token_ids) != ids_checksum:
        raise CorruptBlockError("decoded token ids do not match their checksum")
    return doc_ids, lengths, token_ids


def _iter_blocks(
    encoded: Iterator[tuple[pa.Table, np.ndarray, np.ndarray]], block_tokens: int
) -> Iterator[Block]:
    """Group whole documents into blocks of at least `block_tokens` tokens, except for the last."""
    buffer, remaining = [], block_tokens
    for batch, token_ids, offsets in encoded:
        doc_ids = batch["doc_id"].to_numpy()
        lengths = np.diff(offsets)
        start = 0
        while start < len(batch):
            stop = min(np.searchsorted(offsets, offsets[start] + remaining), len(batch))
            tokens = token_ids[offsets[start] : offsets[stop]]
            buffer.append((doc_ids[start:stop], lengths[start:stop], tokens))
            remaining, start = remaining - len(tokens), stop
            if remaining <= 0:
                yield tuple(map(np.concatenate, zip(*buffer, strict=True)))
                buffer, remaining = [], block_tokens
    if buffer:
        yield tuple(map(np.concatenate, zip(*buffer, strict=True)))
