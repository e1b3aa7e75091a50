"""A document quality classifier that combines text features with a hierarchical site prior.

Each level of a site, such as the host and then the path, has a rate of good documents drawn from a
beta distribution centred on the parent level's rate. The concentration is estimated from the
observed variance between that level's rates. Sites with few documents are therefore shrunk towards
their parent, and if there is no between-site variance, all sites get the global rate.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    lower,
    make_valid_utf8,
    regexp_extract,
    regexp_replace,
    to_json,
    try_divide,
    try_parse_url,
    xxhash64,
)

from tillcast.llm.arrays import distinct, lengths_to_row_indices, mix64
from tillcast.llm.corpus import bounded_sample, get_max_labels, text_or_empty
from tillcast.llm.logistic import fit_logistic
from tillcast.llm.texts import Texts, block_udf
from tillcast.operators.skew import salted_join
from tillcast.storage.workspace import as_table

THRESHOLD = 0.5
CHARACTER_CLASSES = (
    "lower_case",
    "upper_case",
    "digits",
    "white_space",
    "punctuation",
    "symbols",
)
SIGNALS = (
    *CHARACTER_CLASSES,
    "log_words",
    "shortness",
    "word_length",
    "variety",
    "stutter",
)
# Bounds on the parent rate's weight (in documents), and the minimum distance of a rate from 0 or 1.
PRIOR_WEIGHT_BOUNDS = (2.0, 1e9)
RATE_EPSILON = 1e-6


def extract_url_levels(url: Column) -> list[Column]:
    """Extract the host without "www." and the first path segment; null where the URL has none."""
    host = regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")
    return [host, regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)]


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    levels: Sequence[Column],
    *,
    threshold: float = THRESHOLD,
    max_examples: int = 100_000,
) -> DataFrame:
    """Return `doc_id`, `text_score`, `site_rate`, the posterior `score` and `kept` for each row.

    Each document contributes its label, or its `text_score` if unlabelled, to its sites' rates,
    but is left out of its own `site_rate`. A null host or path is treated as a site of its own,
    null text is scored as empty, and duplicate rows all count. Without labels every score is 0.5.
    Other columns are ignored, and empty input returns no rows.

    Args:
        labels: `doc_id` and a 0/1 `quality`. Nulls are skipped, and the highest label per id is used.
        levels: The site hierarchy from coarse to fine, such as `extract_url_levels(F.col("url"))`.
        max_examples: Maximum number of labelled rows, sampled by hash, used to train the text
            model.
    """
    site_cols = [f"site_{depth}" for depth in range(len(levels))]
    # Encode as JSON so that null hashes as a distinct value; xxhash64 would otherwise skip it.
    site_keys = (xxhash64(to_json(array(level.cast("string")))) for level in levels)
    features_df = docs.select(
        "doc_id", *site_keys, extract_text_signals(text_or_empty())
    )
    features_df = features_df.toDF("doc_id", *site_cols, "signals")
    df = as_table(features_df.join(get_max_labels(labels, "quality"), "doc_id", "left"))
    logit, base_rate = _fit_text_model(df, max_examples)
    df = df.select(
        "doc_id",
        *site_cols,
        logit.alias("logit"),
        coalesce("label", _sigmoid(logit)).alias("good"),
    )
    n_docs, sum_good = df.agg(count("*"), F.sum("good")).first()
    global_rate = lit(((sum_good or 0) + 1) / (n_docs + 2))
    df = df.withColumns({"parent_rate": global_rate, "site_rate": global_rate})
    for depth in range(len(site_cols)):
        df = _add_level_rates(df, site_cols[: depth + 1])
    clipped_rate = least(
        greatest("site_rate", lit(RATE_EPSILON)), lit(1 - RATE_EPSILON)
    )
    log_likelihood_ratio = col("logit") - math.log(base_rate / (1 - base_rate))
    score = _sigmoid(log_likelihood_ratio + log(clipped_rate / (1 - clipped_rate)))
    return df.select(
        "doc_id",
        _sigmoid(col("logit")).alias("text_score"),
        "site_rate",
        score.alias("score"),
        (score >= threshold).alias("kept"),
    )


def _add_level_rates(df: DataFrame, site_cols: list[str]) -> DataFrame:
    """Update `parent_rate` (all documents) and `site_rate` (leave-one-out) for the next level."""
    site_stats_df = as_table(
        df.groupBy(*site_cols).agg(
            count("*").alias("documents"),
            F.sum("good").alias("sum_good"),
            F.max("parent_rate").alias("expected"),
        )
    )
    prior_weight = _estimate_prior_weight(site_stats_df)
    n_docs = col("documents")
    sum_good = col("sum_good")
    leave_one_out_sum = sum_good - col("good")
    rates = {
        "parent_rate": (prior_weight * col("parent_rate") + sum_good)
        / (prior_weight + n_docs),
        "site_rate": (prior_weight * col("site_rate") + leave_one_out_sum)
        / (prior_weight + n_docs - 1),
    }
    joined_df = salted_join(
        df, site_stats_df, site_cols, size="documents", deal_by=["doc_id"]
    )
    return joined_df.withColumns(rates).select(*df.columns)


def _estimate_prior_weight(site_stats_df: DataFrame) -> float:
    """Estimate the beta prior's weight w by the method of moments.

    The number of good documents out of n has variance n p (1 - p) (1 + (n - 1) / (w + 1)).
    """
    n_docs = col("documents")
    expected_rate = col("expected")
    bernoulli_variance = expected_rate * (1 - expected_rate)
    excess_variance = (
        col("sum_good") - n_docs * expected_rate
    ) ** 2 / n_docs - bernoulli_variance
    correlation_expr = try_divide(
        F.sum(excess_variance), F.sum(bernoulli_variance * (n_docs - 1))
    )
    correlation = site_stats_df.filter(n_docs > 1).agg(correlation_expr).first()[0] or 0
    min_weight, max_weight = PRIOR_WEIGHT_BOUNDS
    return max(1 / max(correlation, 1 / max_weight) - 1, min_weight)


def _fit_text_model(df: DataFrame, max_examples: int) -> tuple[Column, float]:
    """Fit a logistic regression on the signals and return its logit and training base rate."""
    labelled_df = df.filter(col("label").isNotNull()).select(
        "doc_id", "label", "signals.*"
    )
    sample = bounded_sample(labelled_df, max_examples).toArrow()
    labels = sample["label"].to_numpy()
    weights, bias = fit_logistic(
        np.column_stack([sample[name] for name in SIGNALS]), labels
    )
    terms = (
        weight * col("signals")[name] for name, weight in zip(SIGNALS, weights.tolist())
    )
    return sum(terms, lit(bias)), (float(labels.sum()) + 1) / (len(labels) + 2)


def extract_text_signals(text: Column) -> Column:
    """Return a struct of the `SIGNALS`: language-agnostic features, mostly between 0 and 10."""

    def extract_signals(blocks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pa.StructArray.from_arrays(_compute_signals(Texts.of(block)), SIGNALS)
            for block in blocks
        )

    return block_udf(extract_signals, ", ".join(f"{name} double" for name in SIGNALS))(
        make_valid_utf8(text)
    )


def _compute_signals(texts: Texts) -> list[np.ndarray]:
    text_lengths = np.diff(texts.bounds)
    n_classes = len(CHARACTER_CLASSES)
    bin_indices = lengths_to_row_indices(text_lengths) * n_classes + texts.classes(
        _classify_character
    )
    class_counts = (
        np.bincount(bin_indices, minlength=len(texts) * n_classes)
        .reshape(-1, n_classes)
        .T
    )
    words = texts.lower().words()
    row_indices = lengths_to_row_indices(words.counts)
    word_counts = np.maximum(words.counts, 1)
    keys = row_indices << 40 | (mix64(words.hashes()) >> 24).view(np.int64)
    distinct_counts = np.bincount(distinct(keys) >> 40, minlength=len(texts))
    consecutive_repeats = np.bincount(
        row_indices[1:][keys[1:] == keys[:-1]], minlength=len(texts)
    )
    return [
        *(10 * class_counts / np.maximum(text_lengths, 1)),
        np.log(word_counts),
        10 / np.sqrt(word_counts),
        np.log1p(text_lengths / word_counts),
        10 * distinct_counts / word_counts,
        10 * consecutive_repeats / word_counts,
    ]


def _classify_character(character: str) -> int:
    class_matches = (
        character.isalpha() and not character.isupper(),
        character.isupper(),
        character.isdigit(),
        character.isspace(),
        character in ".,;:?'\"()-",
        True,
    )
    return class_matches.index(True)


def _sigmoid(logit: Column) -> Column:
    return 1 / (1 + exp(-logit))
