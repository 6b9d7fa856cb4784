"""Small synthetic corpora and test helpers."""

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestlake.llm.queries import load_reference_sql

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  two  Words\n",
    "no break here \x1c\x1f \x85 nul\x00byte",
    "ÄÖ äö İ ſ K 😀😀 漢字かな 𐐀 ١٢٣ ½",
    "it's they'll  'S 's\n\n\n  x 　 y  z   ",
    "<|endoftext|> is only text",
    "x" * 70 + "a " + "x" * 70 + "b",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    block to sender key count rank task serial length start offset ids id root words spans host
    content line lines common language weight region group digest kept n_words address payload head
    sha1 vector space _salt carried_0 a.b
""".split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: int, num_words: int, vocabulary: int = 100_000) -> str:
    """Generate random words. Different seeds share no passages unless the vocabulary is tiny."""
    rng = random.Random(seed)
    to_letters = str.maketrans("0123456789", "aeioubdklm")
    return " ".join(
        str(rng.randrange(vocabulary)).translate(to_letters) for _ in range(num_words)
    )


def edited(text: str, seed: int, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng, tokens = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"edit{rng.randrange(1000)}"
    return " ".join(tokens)


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Create a DataFrame of `doc_id`, `text`, the `extra_ddl` columns and `CONFLICTING_COLUMNS`."""
    schema = ", ".join(filter(None, ["doc_id long, text string", extra_ddl]))
    return with_conflicting_columns(spark.createDataFrame(list(rows), schema))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("unrelated")))


def stored_rows(folder: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def run_reference_sql(folder: str, query: str) -> list[tuple]:
    """Run the query's reference SQL in DuckDB and return the sorted rows."""
    with duckdb.connect() as conn:
        for table in ("documents", "pages"):
            conn.register(table, pq.read_table(f"{folder}/{table}.parquet"))
        return sorted(conn.execute(load_reference_sql(query)).fetchall())


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
