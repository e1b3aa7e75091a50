"""Run each corpus operator on a directory's full `documents` table and report counts and hashes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    octet_length,
    sha2,
    size,
    transform,
)

from tillcast.llm.bpe import BytePairTokenizer, token_count
from tillcast.llm.context_mixing import train_context_mixer
from tillcast.llm.corpus import in_fold, read_table, row_key, text_or_empty
from tillcast.llm.exact_dedup import find_exact_duplicates
from tillcast.llm.identifiers import IDENTIFIER_PATTERNS
from tillcast.llm.line_rules import remove_frequent_lines, compute_text_counts
from tillcast.llm.minhash import MinHashScheme
from tillcast.llm.near_dedup import find_near_duplicates
from tillcast.llm.packing import chunk_documents, pack_best_fit
from tillcast.llm.pii import sanitize
from tillcast.llm.site_quality import score_quality
from tillcast.llm.suffix_dedup import remove_repeated_passages
from tillcast.llm.toxicity import THRESHOLD, train_toxicity_model
from tillcast.llm.unigram import unigram_scores
from tillcast.storage.workspace import as_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# The (fold index, fold count) of the ids held out from training.
LABEL_TEST_FOLD = (1, 3)
LANGUAGE_TEST_FOLD = (2, 7)

# DuckDB reference queries that the tests use to validate two of the reports.
EXACT_DEDUP_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents)
SELECT doc_id, first(doc_id) OVER best_first AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER best_first = 1 AS kept, sha256(content) AS text_sha256
FROM texts
WINDOW best_first AS (PARTITION BY content ORDER BY code_points DESC, doc_id NULLS LAST)
"""

QUALITY_RULES_SQL = r"""
WITH pages AS (
    SELECT source, text, row_number() OVER (ORDER BY source, text) AS page,
           count(*) OVER (PARTITION BY source) AS host_pages,
           regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words
    FROM (SELECT DISTINCT source, coalesce(text, '') AS text FROM documents)),
lines AS (
    SELECT *, regexp_extract_all(
        regexp_replace(lower(line), '[0-9]+', '0', 'g'), '[^\x20\x09-\x0D]+') AS plain
    FROM (SELECT source, page, host_pages, unnest(string_split(text, chr(10))) AS line FROM pages)
    WHERE len(plain) > 0),
line_counts AS (
    SELECT page, count(*) - count(DISTINCT line) AS duplicates,
           sum(len(plain)) FILTER (sharing > 5 AND sharing > least(10, 0.01 * host_pages)) AS lost
    FROM (SELECT *, count(DISTINCT page) OVER (PARTITION BY source, plain) AS sharing FROM lines)
    GROUP BY page),
repeated_windows AS (
    SELECT page, place
    FROM (SELECT page, unnest(range(len(words))) AS place,
                 unnest(words) AS a, unnest(words[2:]) AS b, unnest(words[3:]) AS c FROM pages)
    WHERE c IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY page, a, b, c) > 1),
repeat_counts AS (
    SELECT page, count(DISTINCT place + step) AS repeats
    FROM repeated_windows, range(3) AS steps(step) GROUP BY page)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(pages.text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(pages.text, '[#*$%&|<>]')) AS n_symbols,
       coalesce(duplicates, 0) AS n_dup_lines, coalesce(repeats, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND n_words - coalesce(lost, 0) >= greatest(20, 0.5 * n_words) AS kept,
       coalesce(lost, 0)::BIGINT AS n_removed_words
FROM documents
JOIN pages ON pages.source IS NOT DISTINCT FROM documents.source
          AND pages.text = coalesce(documents.text, '')
LEFT JOIN line_counts USING (page)
LEFT JOIN repeat_counts USING (page)
"""


def read_training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "labels").filter(~in_fold(*LABEL_TEST_FOLD))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's identifiers by kind and list sanitised spans as `kind:start:end`."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    kinds = [identifier.kind for identifier in IDENTIFIER_PATTERNS]
    return sanitize(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def best_fit_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack tokenised document chunks into 2048-token sequences and report each chunk's position."""
    chunks_df = chunk_documents(
        read_table(spark, sf_dir, "documents"), BytePairTokenizer(spark)
    )
    return pack_best_fit(chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and an 85% similarity threshold."""
    scheme = MinHashScheme(shingle_words=3, threshold=0.85)
    return find_near_duplicates(read_table(spark, sf_dir, "documents"), scheme).drop(
        "key"
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a unigram baseline and the context mixer."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = in_fold(*LANGUAGE_TEST_FOLD)
    mixer_scores_df = train_context_mixer(docs.filter(~is_held_out)).score(docs)
    mixer_scores_df = mixer_scores_df.select(
        row_key().alias("key"), col("log10_probability").alias("score"), "bits_per_byte"
    )
    mixer_scores_df = as_table(mixer_scores_df.dropDuplicates(["key"]))
    return (
        unigram_scores(docs, ~is_held_out)
        .join(mixer_scores_df, "key")
        .select(
            "doc_id",
            is_held_out.alias("held_out"),
            "n_tokens",
            "n_known",
            "train_tokens",
            col("log10_probability").alias("base_score"),
            "score",
            "bits_per_byte",
        )
    )


def suffix_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of 50+ bytes found in an earlier document and report per-document stats."""
    return remove_repeated_passages(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def site_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score document quality, using `source` as the host and `lang` as the site section."""
    docs = read_table(spark, sf_dir, "documents")
    levels = [col("source"), col("lang")]
    scores_df = score_quality(docs, read_training_labels(spark, sf_dir), levels)
    return scores_df.withColumn("held_out", in_fold(*LABEL_TEST_FOLD))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, excluding held-out labels from training."""
    docs = read_table(spark, sf_dir, "documents")
    score = train_toxicity_model(docs, read_training_labels(spark, sf_dir)).score(
        text_or_empty()
    )
    scores_df = docs.select(
        "doc_id", in_fold(*LABEL_TEST_FOLD).alias("held_out"), score.alias("score")
    )
    return scores_df.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and flag the document to keep in each group."""
    groups_df = find_exact_duplicates(read_table(spark, sf_dir, "documents"))
    digest = sha2("normalized", 256).alias("text_sha256")
    return groups_df.select("doc_id", "keep_id", "group_size", "kept", digest)


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's counts and whether it passes length, repetition and boilerplate rules."""
    docs = read_table(spark, sf_dir, "documents")
    counts_df = docs.select(
        "doc_id", "text", "source", compute_text_counts(col("text")).alias("counts")
    )
    n_words = col("counts.n_words")
    n_repeat_words = col("counts.n_repeat_words")
    fails_base_rules = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    return remove_frequent_lines(counts_df, host="source").select(
        "doc_id",
        "counts.*",
        fails_base_rules.alias("base_failed"),
        (~fails_base_rules & col("kept")).alias("kept"),
        "n_removed_words",
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and the hashes of its token ids and decoded text."""
    round_trip = BytePairTokenizer(spark).round_trip(text_or_empty()).alias("coded")
    return (
        read_table(spark, sf_dir, "documents")
        .select("doc_id", round_trip)
        .select(
            "doc_id",
            token_count(col("coded.ids")).alias("n_tokens"),
            sha2("coded.ids", 256).alias("ids_sha256"),
            sha2("coded.decoded", 256).alias("decoded_sha256"),
        )
    )
