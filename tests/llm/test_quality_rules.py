import re
from collections import Counter, defaultdict

from pestlake.llm import queries
from pestlake.llm.quality_rules import QualityRules, apply_quality_rules
from pestlake.operators import lookups
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    stored_rows,
    words,
)


def statistics(text):
    text, tokens = text or "", words(text)
    lines = [line for line in text.split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeat_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeat_positions),
    )


def brute_force(rows, rules):
    def normalize(line):
        return re.sub("[0-9]+", "0", " ".join(words(line))).lower()

    texts_by_line = defaultdict(set)
    texts_by_host = defaultdict(set)
    for _, text, host in rows:
        for line in filter(words, (text or "").split("\n")):
            texts_by_line[host, normalize(line)].add(text)
            texts_by_host[host].add(text)
    result = []
    for doc_id, text, host in rows:
        relative_limit = rules.max_line_percent * len(texts_by_host[host]) / 100
        limit = max(
            rules.max_line_documents, min(relative_limit, rules.always_common_above)
        )
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if len(texts_by_line[host, normalize(line)]) <= limit
        ]
        stats = statistics(text)
        n_remaining = len(words("\n".join(retained_lines)))
        is_repetitive = 100 * stats[4] > rules.max_repeat_percent * stats[0]
        failed = stats[0] < rules.min_words or is_repetitive
        min_remaining = max(
            rules.min_remaining_words, rules.min_remaining_percent * stats[0] / 100
        )
        removed_counts = len(lines) - len(retained_lines), stats[0] - n_remaining
        flags = n_remaining < min_remaining, not failed and n_remaining >= min_remaining
        result.append(
            (
                doc_id,
                *stats,
                failed,
                *removed_counts,
                *flags,
                text and "\n".join(retained_lines),
            )
        )
    return result


def test_matches_brute_force_on_edge_case_rows(spark, many_tasks, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", 0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c a b c x",
        "x\n\n \nx\nx \n<#>",
    ]
    texts.append(random_text(0, 90_000, 99))
    texts += [
        f"{random_text(n, 3 * n, 5 + n)}\n\nPage {n} of  9\n{random_text(n % 3, 40)}"
        for n in range(60)
    ]
    rows = [(n, text, [None, "a"][n % 2]) for n, text in enumerate(texts)]
    rows += [
        rows[20],
        rows[20],
        (None, *rows[21][1:]),
        (22, "another text with that id", "a"),
    ]
    actual = apply_quality_rules(documents(spark, rows, "source string")).collect()
    assert Counter(map(tuple, actual)) == Counter(brute_force(rows, QualityRules()))


def test_line_frequency_is_per_host_and_ignores_duplicate_documents(spark):
    footer = random_text(0, 80)
    rows = [(n, f"{random_text(n, 60)}\n{footer}", "busy") for n in range(1, 6)]
    rows += [(6, f"{random_text(6, 10)}\n{footer.upper()}", "busy")]
    rows += [
        (n, f"{random_text(n, 10)}\n{footer}", "at the limit") for n in range(11, 16)
    ]
    rows += [(n, footer, "mirror") for n in range(21, 41)]
    result = apply_quality_rules(documents(spark, rows, "site string"), host="site")
    rows_by_id = {row.doc_id: row for row in result.collect()}
    assert [n for n, row in rows_by_id.items() if not row.kept] == [6]
    assert {n for n, row in rows_by_id.items() if row.n_common_lines} == set(
        range(1, 7)
    )
    assert rows_by_id[1].text == random_text(1, 60)


def test_boilerplate_footer_is_detected_on_large_host(spark):
    footer = random_text(0, 80)
    rows = [(n, f"{random_text(n, 10)}\n{footer}", "large") for n in range(1, 12)]
    rows += [(n, random_text(n, 3), "large") for n in range(12, 3500)]
    result = apply_quality_rules(documents(spark, rows, "source string"))
    actual = (
        result.where("n_common_lines > 0")
        .select("doc_id", "depleted", "kept")
        .collect()
    )
    assert sorted(actual) == [(n, True, False) for n in range(1, 12)]


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [], "source string")).count() == 0


def test_query_matches_brute_force_without_python_udfs(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    rows = [
        (row["doc_id"], row["text"], row["source"]) for row in stored_rows(data_dir)
    ]
    result = queries.line_quality(spark, data_dir)
    expected = [row[:-1] for row in brute_force(rows, QualityRules())]
    assert sorted(map(tuple, result.collect())) == sorted(expected)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan)
