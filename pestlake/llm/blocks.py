"""Look up every word position in a corpus without shuffling one row per position.

Documents are hash-partitioned into blocks of a few megabytes. Each block sends its requests as one
message of packed arrays per shard; each shard processes all its messages together, and the
responses are cogrouped with the original block. Keys are deduplicated within a block, so a passage
that makes up a third of the corpus reaches its shard only once per block. Block assignment depends
only on document ids, so a retried task sends the same messages.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pestlake.llm.arrays import (
    build_binary_column,
    to_bytes_and_offsets,
    find_run_offsets,
)

BLOCK_BYTES = 4 << 20
_ROW_BYTES = 64


@dataclass(frozen=True)
class DocumentBlocks:
    """Documents with an assigned `block` id, plus the block count and total size in bytes."""

    rows: DataFrame
    count: int
    total_bytes: int

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> Self:
        """Derive the block count from the size of `text` and assign blocks by hashing `doc_id`.

        The shard that owns a hot key receives a message from every block. Beyond a few terabytes,
        block size therefore grows with the square root of corpus size, to about 30 MB at 100 TB.
        """
        row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_BYTES
        total_bytes = docs.agg(F.sum(row_bytes)).first()[0] or 0
        num_blocks = total_bytes // max(block_bytes, math.isqrt(8 * total_bytes)) + 1
        blocks_df = docs.withColumn(
            "block", F.pmod(F.xxhash64("doc_id"), F.lit(num_blocks))
        )
        return cls(blocks_df, num_blocks, total_bytes)

    def map(
        self, func: Callable[[pa.Table], pa.Table], schema: str | StructType
    ) -> DataFrame:
        """Apply `func` to each block. All passes in a query reuse the same shuffle of the text."""
        return self._grouped().applyInArrow(lambda block: func(block), schema)

    def meet(
        self,
        responses: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str | StructType,
    ) -> DataFrame:
        """Cogroup each block with the messages addressed to it and apply `func`."""
        cogrouped = self._grouped().cogroup(responses.groupBy("to"))
        # A block may span several batches, and Arrow's `if_else` fails on sliced string chunks.
        return cogrouped.applyInArrow(
            lambda block, messages: func(block.combine_chunks(), messages), schema
        )

    def _grouped(self):
        # New attribute ids avoid an ambiguous self-join with responses derived from the same rows.
        return self.rows.toDF(*self.rows.columns).groupBy("block")


def answer(
    requests: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Group request messages by destination shard and apply `func` to each group."""
    return requests.groupBy("to").applyInArrow(lambda messages: func(messages), schema)


def message_schema(*fields: str) -> str:
    """Return the DDL schema for messages with the given packed fields."""
    return ", ".join(["to long", "sender long", *(f"{name} binary" for name in fields)])


def pack_messages(to: np.ndarray, sender: int, **fields: np.ndarray) -> pa.Table:
    """Pack `fields` into one message per run of consecutive equal destinations in `to`."""
    offsets = find_run_offsets(to)
    destinations = to[offsets[:-1]].astype(np.int64)
    packed = {
        name: build_binary_column(values, offsets) for name, values in fields.items()
    }
    return pa.table(
        {"to": destinations, "sender": np.full_like(destinations, sender), **packed}
    )


def unpack_field(messages: pa.Table, field: str, dtype: type) -> np.ndarray:
    """Return the values of a packed field, concatenated in message order."""
    return to_bytes_and_offsets(messages[field])[0].view(dtype)


def unpack_senders(messages: pa.Table, field: str, dtype: type) -> np.ndarray:
    """Return the sender id for each value of a packed field."""
    counts = (
        np.diff(to_bytes_and_offsets(messages[field])[1]) // np.dtype(dtype).itemsize
    )
    return np.repeat(messages["sender"].to_numpy(), counts)


def get_partition_id(group: pa.Table) -> int:
    """Return a block's id, or the destination shard id for a group of messages."""
    return group["block" if "block" in group.column_names else "to"][0].as_py()


def select_docs_with_id(docs: DataFrame, extra_columns: Sequence = ()) -> DataFrame:
    """Select `doc_id`, `text` and `extra_columns` from rows with a non-null id."""
    columns = [
        F.col("doc_id").cast("long"),
        F.col("text").cast("string"),
        *extra_columns,
    ]
    return docs.filter(F.col("doc_id").isNotNull()).select(*columns)
