"""Column expressions shared by multiple operators."""

import base64
import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def extract_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null input returns an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for all uses in `body`; inside lambdas, Spark would recompute it."""
    # Aggregating an empty array binds the initial value and, unlike `transform`, builds no array.
    return F.aggregate(F.array(), value, lambda acc, _: acc, lambda bound: body(bound))


def concat_pieces(piece_ids: Column, pieces: Iterable[bytes]) -> Column:
    """Look up each of `piece_ids` in `pieces` and concatenate the bytes in order."""
    pieces_json = json.dumps([base64.b64encode(piece).decode() for piece in pieces])
    # Only strings can be joined in linear time. Casting to and from string preserves the bytes.
    lookup = F.from_json(F.lit(pieces_json), "array<binary>").cast("array<string>")
    return F.array_join(F.transform(piece_ids, lambda idx: lookup[idx]), "").cast(
        "binary"
    )
