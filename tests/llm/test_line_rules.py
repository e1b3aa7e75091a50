"""Test boilerplate removal and per-document text statistics."""

import random
from collections import Counter

from pyspark.sql.functions import col

from tests.comparison import assert_same_rows, physical_plan, collect_tuples
from tests.llm.corpora import (
    collect_row_counts,
    make_docs_df,
    assign_doc_ids,
    make_edge_case_rows,
    prose,
    query_documents,
)
from tillcast.llm.line_rules import (
    BoilerplateThresholds,
    remove_frequent_lines,
    compute_text_counts,
)
from tillcast.llm.queries import QUALITY_RULES_SQL, quality_rules


def reference_text_counts(text: str) -> tuple:
    words = text.encode().split()
    lines = [line for line in text.encode().split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    n_symbols, n_word_chars = sum(map(text.count, "#*$%&|<>")), len(
        b"".join(words).decode()
    )
    return (
        len(words),
        n_word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_counts_match_reference(spark):
    rng, fragments = random.Random(1), [*"aab#é    \n\n\r\v ", "a b "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)]
    rows = (
        assign_doc_ids([*texts, "a a a", "a a a a", "ab c d a bc d"])
        + make_edge_case_rows()
    )
    counts_df = make_docs_df(spark, rows).select(
        "doc_id", compute_text_counts(col("text")).alias("counts")
    )
    expected = Counter(
        (doc_id, *reference_text_counts(text or "")) for doc_id, text in rows
    )
    assert collect_row_counts(counts_df, ["doc_id", "counts.*"]) == expected


def test_report_matches_reference_sql_without_python_udfs(spark, medium_shop):
    report_df = quality_rules(spark, medium_shop)
    assert_same_rows(report_df, query_documents(medium_shop, QUALITY_RULES_SQL))
    assert not any(
        keyword in physical_plan(report_df) for keyword in ("Python", "Arrow", "Pandas")
    )


def test_removes_line_only_from_hosts_where_it_is_frequent(spark):
    rows = [(n, f"{prose(n)}\n\n PAGE {n}  of 90", "big") for n in range(6)]
    rows += [(10 + n, f"{prose(n)}\npage 1 of 2", None) for n in range(5)]
    rows += [(20, "page 3 of 4\n" * 9 + prose(20, 30), "big")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    actual = collect_tuples(
        remove_frequent_lines(docs), "doc_id", "text", "n_removed_words", "kept"
    )
    assert actual[:6] == [(n, f"{prose(n)}\n", 4, True) for n in range(6)]
    assert actual[6:11] == [(doc_id, text, 0, True) for doc_id, text, _ in rows[6:11]]
    assert actual[11] == (20, prose(20, 30), 36, False)
    lenient_df = remove_frequent_lines(docs, limits=BoilerplateThresholds(max_share=1))
    assert lenient_df.where("n_removed_lines > 0").isEmpty()


def test_removes_footers_with_low_relative_frequency_on_large_host(spark):
    footers = ["\nAll rights reserved."] * 11 + ["\nImprint"] * 19 + ["\nthe end."] * 10
    rows = [
        (n, prose(n, 30) + line, "big") for n, line in enumerate(footers + [""] * 2_000)
    ]
    rows += [(9_000, prose(9_000, 30) + footers[0] * 11, "big")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    actual = collect_tuples(
        remove_frequent_lines(docs), "doc_id", "text", "n_removed_words", "kept"
    )
    assert actual[:30] == [
        (n, prose(n, 30), 3 if n < 11 else 1, True) for n in range(30)
    ]
    assert actual[30:-1] == [(doc_id, text, 0, True) for doc_id, text, _ in rows[30:-1]]
    assert actual[-1] == (9_000, prose(9_000, 30), 33, False)


def test_duplicate_documents_are_not_treated_as_boilerplate(spark):
    rows = assign_doc_ids([prose(7)] * 40) + make_edge_case_rows()
    expected = Counter(
        (doc_id, text or "", len((text or "").split(" ")) >= 20, "own")
        for doc_id, text in rows
    )
    assert (
        collect_row_counts(
            remove_frequent_lines(make_docs_df(spark, rows)),
            ["doc_id", "text", "kept", "host"],
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_frequent_lines(make_docs_df(spark, [])).collect() == []
