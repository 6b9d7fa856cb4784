"""Rule-based quality filtering using only built-in Spark expressions.

Boilerplate such as menus, footers and notices is detected as lines shared by many documents of a
host, and removed. Documents that are mostly boilerplate, too short or too repetitive are rejected.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pestlake.llm.expressions import WORD_PATTERN, let, extract_words
from pestlake.operators.lookups import lookup_join
from pestlake.runtime import ScratchStorage

# The characters that count as symbols.
SYMBOL_PATTERN = r"[#*$%&|<>]"

# Including the id in the join key spreads duplicate texts across tasks to avoid skew.
_ROW_KEY = ["content", "id_key"]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for `apply_quality_rules`.

    A document needs at least `min_words` words, with at most `max_repeat_percent` of them in
    repeated trigrams. A line is boilerplate if it appears in more than `max_line_documents` and
    more than `max_line_percent` of a host's documents. Above `always_common_above` documents, it is
    boilerplate regardless of host size. After boilerplate removal, a document must retain at least
    `min_remaining_words` and `min_remaining_percent` of its words.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 5
    max_line_percent: float = 0.5
    min_remaining_words: int = 25
    min_remaining_percent: int = 30
    always_common_above: int = 10


def apply_quality_rules(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Check each row's `text` against `rules`, counting line frequency per `host` column value.

    Returns `doc_id`, the fields of `text_statistics`, `base_failed` (too short or repetitive),
    `n_common_lines` and `n_common_words` (boilerplate removed), `depleted`, `kept`, and the `text`
    without boilerplate. The text is shuffled only if that last column is used.

    Lines are compared ignoring case, whitespace and numeric values. Lines without words are never
    removed. Documents are identified by their text, so duplicates count once and get the same
    result. Null hosts are grouped as one host. Null text has no words, is rejected and stays null.
    Null ids are passed through. Text is never truncated.
    """
    keyed_docs = docs.select(
        F.col("doc_id").cast("long"),
        F.col("text").cast("string"),
        F.xxhash64(docs[host].cast("string")).alias("host"),
    ).withColumns(
        {"content": F.xxhash64("host", "text"), "id_key": F.xxhash64("doc_id")}
    )

    with ScratchStorage(docs.sparkSession) as scratch:
        lines = scratch.save(_explode_lines(keyed_docs))
        boilerplate = scratch.save(_find_boilerplate_lines(lines, rules, scratch))
        matched_lines = lookup_join(
            lines, boilerplate, ["host", "line"], "id_key", "inner"
        )
        collected_lines = F.collect_set(F.struct("at", "words")).alias("common")
        doc_boilerplate = ScratchStorage(docs.sparkSession).save(
            matched_lines.groupBy(*_ROW_KEY).agg(collected_lines)
        )

    with_stats = keyed_docs.select(
        "*", F.inline(F.array(text_statistics(F.col("text"))))
    )
    joined = with_stats.join(doc_boilerplate, _ROW_KEY, "left")
    removed_lines = F.coalesce("common", F.array())
    remaining_words = F.col("n_words") - F.col("n_common_words")
    return joined.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (
            (F.col("n_words") < rules.min_words)
            | (
                100 * F.col("n_repeat_words")
                > rules.max_repeat_percent * F.col("n_words")
            )
        ).alias("base_failed"),
        F.array_size(removed_lines).cast("long").alias("n_common_lines"),
        _total(removed_lines["words"]).alias("n_common_words"),
        (
            (remaining_words < rules.min_remaining_words)
            | (100 * remaining_words < rules.min_remaining_percent * F.col("n_words"))
        ).alias("depleted"),
        (~F.col("base_failed") & ~F.col("depleted")).alias("kept"),
        _remove_lines(F.col("text"), removed_lines["at"]).alias("text"),
    )


def text_statistics(text: Column) -> Column:
    """Return a struct of text statistics, treating null as empty.

    Fields: `n_words`; `word_chars`, the code points in words; `n_symbols`; `n_dup_lines`, the lines
    that contain a word and duplicate an earlier line; and `n_repeat_words`, the words covered by
    any trigram that occurs more than once.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_stats(words: Column) -> Column:
        fields = {
            "n_words": F.array_size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(
                lines, lambda x: F.size(x) - F.size(F.array_distinct(x))
            ),
            "n_repeat_words": F.when(
                F.size(words) > 3, _count_repeated_words(words)
            ).otherwise(0),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    return let(extract_words(text), build_stats)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting to make duplicates adjacent."""
    n_trigrams = F.size(words) - 2
    slices = [
        F.slice(words, start, n_trigrams).alias(f"word{start}") for start in (1, 2, 3)
    ]
    trigrams = F.sort_array(
        F.arrays_zip(*slices, F.sequence(F.lit(1), n_trigrams).alias("at"))
    )

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def equals_previous(index: Column) -> Column:
            matches = [
                sorted_trigrams[index][f"word{n}"]
                == sorted_trigrams[index - 1][f"word{n}"]
                for n in (1, 2, 3)
            ]
            return matches[2] & matches[1] & matches[0]

        def get_word_positions(index: Column) -> Column:
            return F.array(
                *(
                    sorted_trigrams[index - lag]["at"] + n
                    for lag in (0, 1)
                    for n in (0, 1, 2)
                )
            )

        duplicate_indices = F.filter(
            F.sequence(F.lit(1), n_trigrams - 1), equals_previous
        )
        return F.size(
            F.array_distinct(
                F.flatten(F.transform(duplicate_indices, get_word_positions))
            )
        )

    return let(trigrams, count_covered_words)


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return the normalised-text hash, index and word count of each line that contains a word."""
    lines = docs.select(
        *_ROW_KEY, "host", F.posexplode(F.split("text", "\n")).alias("at", "raw")
    )

    def build_line_features(words: Column) -> Column:
        normalised = F.lower(F.regexp_replace(F.array_join(words, " "), "[0-9]+", "0"))
        return F.struct(
            F.xxhash64(normalised).alias("line"), F.size(words).alias("words")
        )

    features = F.inline(
        F.transform(F.array(extract_words(F.col("raw"))), build_line_features)
    )
    return lines.select(*_ROW_KEY, "host", "at", features).filter("words > 0")


def _remove_lines(text: Column, line_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.array_size(lines) - 1), line_indices
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return let(F.split(text, "\n"), join_remaining_lines)


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def _find_boilerplate_lines(
    lines: DataFrame, rules: QualityRules, scratch: ScratchStorage
) -> DataFrame:
    """Return (`host`, `line`) pairs above the thresholds. The distinct count spreads hot keys."""
    doc_count = F.count_distinct("content")
    host_counts = scratch.save(
        lines.groupBy("host").agg(doc_count.alias("host_documents"))
    )
    line_counts = lines.groupBy("host", "line").agg(doc_count.alias("documents"))
    frequent_lines = line_counts.filter(F.col("documents") > rules.max_line_documents)
    exceeds_max_percent = 100 * F.col("documents") > rules.max_line_percent * F.col(
        "host_documents"
    )
    return (
        lookup_join(frequent_lines, host_counts, ["host"], "line")
        .filter(exceeds_max_percent | (F.col("documents") > rules.always_common_above))
        .select("host", "line")
    )
