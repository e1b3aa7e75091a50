"""Boilerplate removal and per-text quality counts, using only built-in Spark SQL functions."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    first,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    md5,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from tillcast.llm.corpus import WHITESPACE_PATTERN, row_struct, text_or_empty
from tillcast.operators.skew import salted_join
from tillcast.storage.workspace import StoreFn, as_table, scratch_tables

SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 3


@dataclass(frozen=True)
class BoilerplateThresholds:
    """Thresholds for detecting boilerplate lines and rejecting documents after their removal.

    A line is boilerplate on a host if its document frequency exceeds both `max_documents` and
    `max_share` of the host's documents, or exceeds `max_documents_at_any_share` regardless of host
    size. A document is rejected if it retains fewer than `min_words` or `min_share` of its words.
    """

    max_documents: int = 5
    max_share: float = 0.01
    min_words: int = 20
    min_share: float = 0.5
    max_documents_at_any_share: int = 10


def remove_frequent_lines(
    docs: DataFrame,
    host: Column | str = "source",
    limits: BoilerplateThresholds = BoilerplateThresholds(),
) -> DataFrame:
    """Remove lines shared by many of a host's documents, and flag documents with too little left.

    Returns every input row and column, with those lines removed from `text`, plus
    `n_removed_lines`, `n_removed_words` and `kept`. Lines are compared after normalizing case,
    whitespace and numbers; blank lines are never removed. Duplicate texts and rows on a host count
    as one document and get the same result. Null hosts are treated as one host. A null text becomes
    empty and is rejected. Existing columns with the output names are overwritten. Empty input
    returns an empty DataFrame.
    """
    host = col(host) if isinstance(host, str) else host
    pages = docs.select(
        row_struct(docs),
        text_or_empty().alias("text"),
        xxhash64(host.cast("string")).alias("host"),
        # Make the digest non-nullable so Spark does not recompute it for the join's null check.
        coalesce(unhex(md5(text_or_empty())), lit(b"")).alias("page"),
    )
    with scratch_tables(docs.sparkSession) as store:
        lines = transform(_split_lines(col("text")), _summarize_line).alias("lines")
        distinct_pages = pages.select("host", "page", lines).groupBy("host", "page")
        summaries = store(
            distinct_pages.agg(
                first("lines").alias("lines"), F.count("*").alias("copies")
            )
        )
        page_results = as_table(_detect_boilerplate(summaries, limits, store))

    def join_remaining_lines(lines: Column) -> Column:
        positions = array_except(sequence(lit(0), size(lines) - 1), "removed")
        return array_join(transform(positions, lambda pos: lines[pos]), "\n")

    row = (
        col("row")
        .withField("text", _let(_split_lines(col("row.text")), join_remaining_lines))
        .withField("n_removed_lines", size("removed").cast("long"))
        .withField("n_removed_words", col("n_removed_words"))
        .withField("kept", col("kept"))
    )
    joined = salted_join(
        pages, page_results, ["host", "page"], size="copies", deal_by=["host"]
    )
    return joined.select(row.alias("row")).select("row.*")


def _detect_boilerplate(
    summaries: DataFrame, limits: BoilerplateThresholds, store: StoreFn
) -> DataFrame:
    """Return the `removed` line positions, `n_removed_words` and `kept` per host and page."""
    lines = summaries.select("host", "page", posexplode("lines").alias("place", "line"))
    lines = lines.select("host", "page", "place", "line.*").filter(col("words") > 0)
    line_doc_counts = (
        summaries.select("host", explode(array_distinct("lines.hash")).alias("hash"))
        .groupBy("host", "hash")
        .agg(F.count("*").alias("documents"))
        .filter(
            col("documents")
            > min(limits.max_documents, limits.max_documents_at_any_share)
        )
    )
    host_doc_counts = summaries.groupBy("host").agg(
        F.count("*").alias("host_documents")
    )
    frequent_lines = store(
        salted_join(
            line_doc_counts, host_doc_counts, ["host"], size="host_documents"
        ).filter(
            (col("documents") > limits.max_share * col("host_documents"))
            | (col("documents") > limits.max_documents_at_any_share)
        )
    )
    removals = (
        salted_join(lines, frequent_lines, ["host", "hash"], size="documents")
        .groupBy("host", "page")
        .agg(
            collect_list("place").alias("removed"),
            F.sum("words").alias("n_removed_words"),
        )
    )
    total_words = aggregate("lines.words", lit(0), lambda total, count: total + count)
    removed_words = coalesce("n_removed_words", lit(0))
    pages = summaries.select("host", "page", "copies", total_words.alias("words"))
    required_words = greatest(lit(limits.min_words), limits.min_share * col("words"))
    return pages.join(removals, ["host", "page"], "left").select(
        "host",
        "page",
        "copies",
        coalesce("removed", array().cast("array<int>")).alias("removed"),
        removed_words.alias("n_removed_words"),
        (col("words") - removed_words >= required_words).alias("kept"),
    )


def _summarize_line(line: Column) -> Column:
    return _let(
        _words(regexp_replace(lower(line), "[0-9]+", "0")),
        lambda words: struct(xxhash64(words).alias("hash"), size(words).alias("words")),
    )


def compute_text_counts(text: Column) -> Column:
    """Return a struct of counts for one text. All counts are 0 for a null or empty text.

    `n_words` and `word_chars` count words and their code points, and `n_symbols` counts matches of
    `SYMBOL_PATTERN`. `n_dup_lines` counts non-blank lines that duplicate an earlier line.
    `n_repeat_words` counts the words covered by any trigram that occurs more than once.
    """
    text = coalesce(text, lit(""))
    non_blank_lines = F.filter(
        _split_lines(text), lambda line: btrim(line, lit(" \t\v\f\r")) != ""
    )

    def build_counts(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": _let(
                non_blank_lines, lambda ls: size(ls) - size(array_distinct(ls))
            ),
            "n_repeat_words": _words_in_repeated_windows(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return _let(_words(text), build_counts)


def _words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Candidates are found by sorting hashes packed with their positions, then verified by sorting
    the n-gram text to rule out hash collisions.
    """

    def get_ngram(pos: Column) -> list[Column]:
        return [words[pos + offset] for offset in range(WINDOW_WORDS)]

    def encode_entry(pos: Column) -> Column:
        return shiftleft(F.hash(*get_ngram(pos)).cast("long"), 32) + pos

    def decode_entry(entry: Column) -> Column:
        pos = entry.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(pos)).alias("words"), pos.alias("place")
        )

    positions = sequence(lit(0), size(words) - WINDOW_WORDS)
    candidates = _filter_duplicate_keys(
        transform(positions, encode_entry), lambda entry: shiftright(entry, 32)
    )
    repeated = _filter_duplicate_keys(
        transform(candidates, decode_entry), lambda entry: entry["words"]
    )
    covered = transform(
        repeated["place"], lambda pos: sequence(pos, pos + WINDOW_WORDS - 1)
    )
    count = size(array_distinct(flatten(covered)))
    return when(size(words) > WINDOW_WORDS, count).otherwise(0)


def _filter_duplicate_keys(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the entries whose key occurs more than once. Entries must sort by that key first."""

    def filter_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: (key(entry) == key(get(sorted_entries, i - 1)))
            | (key(entry) == key(get(sorted_entries, i + 1))),
        )

    return _let(sort_array(entries), filter_adjacent_duplicates)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for `body`. Inlined in a lambda, it would be evaluated per element."""
    return transform(array(value), body)[0]


def _split_lines(text: Column) -> Column:
    return split(coalesce(text.cast("string"), lit("")), "\n")


def _words(text: Column) -> Column:
    return array_remove(split(text, WHITESPACE_PATTERN), "")
