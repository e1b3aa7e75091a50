"""Column expressions and helpers shared by all corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, struct, xxhash64

MAX_DOC_ID = 2**63 - 1
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def doc_id_sort_key() -> Column:
    """Return a sort key for `doc_id` that orders nulls last."""
    return coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID))


def row_key() -> Column:
    """Return a join key that sorts by ID and distinguishes texts with the same or a null ID."""
    return struct(
        doc_id_sort_key().alias("id"), xxhash64(text_or_empty()).alias("text_hash")
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether `doc_id` hashes to the given deterministic fold. Null IDs are in no fold."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)


def row_struct(df: DataFrame) -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with temporary columns."""
    return struct(df["*"]).alias("row")


def filter_by_row_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of `docs` for each matching `row_key` in the `key` column of `keys`."""
    # Flatten the key into top-level columns so the join and deduplication share one shuffle.
    key_cols = ["id", "text_hash"]
    keyed = docs.select(
        *(row_key()[name].alias(name) for name in key_cols), row_struct(docs)
    )
    return (
        keyed.join(keys.select("key.*"), key_cols, "semi")
        .dropDuplicates(key_cols)
        .select("row.*")
    )


def get_max_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return the maximum label per `doc_id` as a 0/1 `label` column, ignoring nulls."""
    non_null = labels.select("doc_id", col(column).cast("int").alias("label")).dropna()
    return non_null.groupBy("doc_id").agg(
        (F.max("label") > 0).cast("int").alias("label")
    )


def bounded_sample(df: DataFrame, size: int) -> DataFrame:
    """Return at most `size` rows, choosing those with the lowest `doc_id` hashes.

    Rows are prefiltered so the task applying the limit receives only slightly more than `size`.
    """
    id_hash = xxhash64("doc_id")
    fraction = (1.1 * size + 100) / max(df.count(), 1)
    return (
        df.filter(id_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(id_hash, *df.columns)
        .limit(size)
    )
