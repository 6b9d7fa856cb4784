"""Detect and redact credentials using regex patterns and a compression-based novelty score.

Regex patterns cover only a few secret formats. To find the rest, every long string in a sensitive
context is appended to its surrounding text and compressed with zstandard, using a dictionary of
common identifiers. Names, words and placeholders add little to the compressed size, whereas a
random key adds about one byte per character.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pestlake.llm.arrays import Batches, rebatch_by_size, whole

REDACTED = "[REDACTED]"
MIN_NOVELTY = 0.75
DICTIONARY_IDENTIFIERS = 2000

# Pattern-based secret kinds, in tie-break order for spans with the same start. Each value is
# (regex, capture group containing the secret, minimum secret length).
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
NOVEL = "novel"
KINDS = (*PATTERNS, NOVEL)

# A sensitive context starts at one of these keywords or at the username in a URL.
SENSITIVE_PATTERN = (
    r"(?i)passw|passphrase|pwd|secret|token|key|auth|bearer|credential|cookie|session|signature"
    r"|private|webhook|://[^\s/:@]{1,64}:"
)

# Common words in code and configuration, as a baseline for corpora with few identifiers.
COMMON_WORDS = """
    abstract access account address admin algorithm application attribute authentication
    authorization base bearer buffer builder cache callback certificate change channel client
    configuration connection container content context controller cookie create credentials current
    database default definition delete description development directory document element encoding
    encryption endpoint environment error example exception expiration factory field file format
    function generate handler header here identifier implementation index information initialize
    insert instance interface internal length listener local manager maximum message method minimum
    name number object options parameter password path placeholder policy primary private process
    production properties provider public query refresh registry replace repository request required
    resource response result secret security server service session settings signature source status
    storage string system template timeout token transaction type update user validation value
    variable version your
"""

_CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-]{16,}={0,2}"
# Substrings of a candidate: the full remainder, path segments, and identifier components.
_PART_PATTERNS = [
    rf"[A-Za-z0-9+][A-Za-z0-9+{chars}]{{15,}}={{0,2}}" for chars in ("/_-", "_-", "")
]
_COMPOUND_IDENTIFIER_PATTERN = r"\b[A-Za-z][a-z]{1,15}(?:[_A-Z][a-z]{2,15}){1,7}\b"
# Allowed separators between two candidates of the same secret: punctuation, whitespace and escaped
# newlines, or a dot-prefixed segment that is too short to be a candidate.
_SEPARATOR_PATTERN = r"(?:\W|\\[rn])*|\.[\w.-]*"
# The BEGIN line of an ASCII-armoured private key with any headers, and the short last body line.
_KEY_HEADER_PATTERN = (
    r"-----BEGIN [A-Z0-9 ]{0,32}PRIVATE KEY(?: BLOCK)?-----"
    r"(?:\s+[A-Za-z-]+: [^\n]*)*"
)
_LAST_KEY_LINE_PATTERN = (
    r"(?:\s|\\[rn])+[A-Za-z0-9+/=]{1,17}(?=(?:\s|\\[rn])+-----END )"
)
# Long numbers and rare words also compress poorly, so they must closely follow a sensitive keyword.
_PLAIN_TEXT_PATTERN = r"[0-9]+|[A-Z]?[a-z]+"
_PLAIN_CONTEXT_CHARS = 40
_SURROUNDING_CHARS = 512
_COMPRESSION_LEVEL = 19
# Provides baseline letter frequencies when there is little surrounding text. The words are reversed
# so that they miss the dictionary and the compressor has to encode them as literals.
_COMPRESSION_PREFIX = "_".join(COMMON_WORDS.split())[::-1].encode()
_BATCH_BYTES = 4 << 20

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "novelty": pa.float64(),
        "match_start": pa.int64(),
    }
)


class Span(NamedTuple):
    """The location of a secret as code point offsets, end exclusive.

    For novel secrets, `novelty` is the compressed bytes added per character. For pattern-based
    secrets, `match_start` is the start of the full match, including any assignment target.
    """

    kind: str
    start: int
    end: int
    novelty: float | None = None
    match_start: int | None = None


def find_common_identifiers(
    docs: DataFrame, limit: int = DICTIONARY_IDENTIFIERS
) -> list[str]:
    """Return the top `limit` snake_case and camelCase identifiers by document frequency.

    Ties are broken by name. Only identifiers made of word-like parts without digits match, which
    excludes frequently leaked keys.
    """
    names = F.regexp_extract_all(
        F.col("text").cast("string"), F.lit(_COMPOUND_IDENTIFIER_PATTERN), 0
    )
    counts = (
        docs.select(F.explode(F.array_distinct(names)).alias("name"))
        .groupBy("name")
        .count()
    )
    return [
        row.name
        for row in counts.orderBy(F.desc("count"), "name").limit(limit).collect()
    ]


def scan_secrets(
    docs: DataFrame,
    identifiers: Sequence[str] | None = None,
    *,
    min_novelty: float = MIN_NOVELTY,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return each row's `doc_id`, secret `spans`, redacted `text` and `carry` columns.

    Spans are sorted by start, then in `KINDS` order. Pattern-based spans are the leftmost
    non-overlapping matches of each pattern; spans from different patterns may overlap. A string is
    a `novel` secret if it overlaps none of them, has at least 16 characters, is in a sensitive
    context, and adds at least `min_novelty` compressed bytes per character. `identifiers` are added
    to the compression dictionary and default to `find_common_identifiers(docs)`.

    A sensitive context runs from a sensitive keyword, which may be inside the string itself, to the
    end of the next non-blank line. It extends across adjacent candidates, such as the lines of a
    key block or the segments of a JWT. A plain number or word must closely follow the keyword.

    Each row is scanned independently and in full, regardless of its length or id. A null text has
    no spans and stays null.
    """
    identifiers = (
        find_common_identifiers(docs) if identifiers is None else list(identifiers)
    )
    carry_aliases = {f"carried_{i}": name for i, name in enumerate(carry)}
    input_df = docs.select(
        F.col("doc_id").cast("long"),
        F.make_valid_utf8(F.col("text").cast("string")).alias("text"),
        *(docs[name].alias(alias) for alias, name in carry_aliases.items()),
    )

    def scan_partition(batches: Batches) -> Batches:
        scanner = SecretScanner(identifiers, min_novelty)
        for batch in rebatch_by_size(batches, "text", _BATCH_BYTES):
            spans, texts = scanner.scan(whole(batch["text"]))
            yield from batch.set_column(1, "text", texts).append_column(
                "spans", spans
            ).to_batches()

    span_type = "struct<kind: string, start: long, end: long, novelty: double, match_start: long>"
    schema = input_df.withColumn(
        "spans", F.lit(None).cast(f"array<{span_type}>")
    ).schema
    carry_cols = [F.col(alias).alias(name) for alias, name in carry_aliases.items()]
    return input_df.mapInArrow(scan_partition, schema).select(
        "doc_id", "spans", "text", *carry_cols
    )


class SecretScanner:
    """Per-task scanner that detects secrets with regex patterns and a dictionary compressor."""

    def __init__(
        self, identifiers: Sequence[str] = (), min_novelty: float = MIN_NOVELTY
    ):
        words = COMMON_WORDS.split()
        # Put the most frequent identifiers last, where back-references are shortest.
        terms = [
            *map(str.upper, words),
            *map(str.title, words),
            *words,
            *reversed(identifiers),
        ]
        dictionary = zstandard.ZstdCompressionDict(
            "_".join(terms).encode(), zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(level=_COMPRESSION_LEVEL)
        self._compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, write_content_size=False
        )
        self._min_novelty = min_novelty

    def scan(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return spans and redacted texts. Only texts matching an Arrow prefilter reach Python."""
        prefilter = "|".join(
            f"(?:{p})" for p in [SENSITIVE_PATTERN, "AKIA", PATTERNS["hex"][0]]
        )
        needs_scan = pc.match_substring_regex(texts, prefilter).fill_null(False)
        spans = [[] for _ in range(len(texts))]
        redacted = []
        for row in pc.indices_nonzero(needs_scan).to_pylist():
            text = texts[row].as_py()
            spans[row] = self.spans(text)
            redacted.append(redact(text, spans[row]))
        texts = pc.replace_with_mask(texts, needs_scan, pa.array(redacted, texts.type))
        return pa.array(spans, pa.list_(_SPAN_TYPE)), texts

    def spans(self, text: str) -> list[Span]:
        """Return the spans of all secrets in `text`, sorted by start and kind."""
        pattern_spans = [
            Span(kind, *match.span(group), match_start=match.start())
            for kind, (pattern, group, min_length) in PATTERNS.items()
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[group]) >= min_length
        ]
        all_spans = [*pattern_spans, *self._novel_spans(text, pattern_spans)]
        return sorted(all_spans, key=lambda span: (span.start, KINDS.index(span.kind)))

    def novelty(self, text: str, start: int, end: int) -> float:
        """Return the compressed bytes per character that `text[start:end]` adds to its context."""
        candidate = text[start:end]
        preceding = text[max(0, start - _SURROUNDING_CHARS) : start]
        # Remove other occurrences so that a repeated key cannot compress against itself.
        context = f"{text[end : end + _SURROUNDING_CHARS]}\n{preceding}".replace(
            candidate, ""
        )
        context_size, combined_size = (
            len(self._compressor.compress(_COMPRESSION_PREFIX + sample.encode()))
            for sample in (context, context + candidate)
        )
        return (combined_size - context_size) / len(candidate)

    def _novel_spans(self, text: str, pattern_spans: list[Span]) -> Iterator[Span]:
        covered = bytearray(len(text))
        for span in pattern_spans:
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
        last_line_re = re.compile(_LAST_KEY_LINE_PATTERN)
        for candidate_start, candidate_end in _find_sensitive_candidates(text):
            for start, end in _get_candidate_ranges(
                text, candidate_start, candidate_end
            ):
                if not any(covered[start:end]) and not _is_plain_text(text, start, end):
                    if (novelty := self.novelty(text, start, end)) >= self._min_novelty:
                        # The last line of a key may be too short to score on its own.
                        tail = last_line_re.match(text, end)
                        span_end = (
                            tail.end()
                            if tail and not any(covered[end : tail.end()])
                            else end
                        )
                        covered[start:span_end] = b"\1" * (span_end - start)
                        yield Span(NOVEL, start, span_end, novelty)


def _find_sensitive_candidates(text: str) -> Iterator[tuple[int, int]]:
    """Yield the start and end offsets of each candidate in a sensitive context."""
    sensitive_mask = bytearray(len(text))
    context_re = re.compile(r"[^\n]*\s*[^\n]*")
    keyword_re = re.compile(SENSITIVE_PATTERN, re.ASCII)
    separator_re = re.compile(_SEPARATOR_PATTERN)
    pos = 0
    while keyword_match := keyword_re.search(text, pos):
        start, end = context_re.match(text, keyword_match.start()).span()
        sensitive_mask[start:end] = b"\1" * (end - start)
        pos = text.find("\n", start) + 1 or len(text)
    header_ends = [match.end() for match in re.finditer(_KEY_HEADER_PATTERN, text)][
        ::-1
    ]

    prev_end = None
    for match in re.finditer(_CANDIDATE_PATTERN, text):
        start, end = match.span()
        while header_ends and header_ends[-1] <= start:
            prev_end = header_ends.pop()
        if any(sensitive_mask[start:end]) or (
            prev_end and separator_re.fullmatch(text, prev_end, start)
        ):
            prev_end = end
            yield start, end
        else:
            prev_end = None


def _is_plain_text(text: str, start: int, end: int) -> bool:
    """Return whether the substring is a number or word not closely preceded by a keyword."""
    if not re.fullmatch(_PLAIN_TEXT_PATTERN, text[start:end]):
        return False
    preceding = " ".join(text[max(0, start - _SURROUNDING_CHARS) : start].split())
    return not re.search(SENSITIVE_PATTERN, preceding[-_PLAIN_CONTEXT_CHARS:], re.ASCII)


def _get_candidate_ranges(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """Return the sorted ranges to score: the full candidate and any parts after a keyword.

    Parts are scored separately because a readable prefix or path would dilute their novelty.
    """
    ranges = {(start, end)}
    if keyword := re.compile(SENSITIVE_PATTERN, re.ASCII).search(text, start, end):
        for pattern in _PART_PATTERNS:
            ranges |= {
                match.span()
                for match in re.compile(pattern).finditer(text, keyword.end(), end)
            }
    return sorted(ranges, key=lambda span: (span[0], -span[1]))


def redact(text: str, spans: Sequence[Span]) -> str:
    """Replace each span with `REDACTED`, merging overlaps. `spans` must be sorted by start."""
    parts, pos = [], 0
    for span in spans:
        if span.start >= pos:
            parts += [text[pos : span.start], REDACTED]
        pos = max(pos, span.end)
    return "".join([*parts, text[pos:]])
