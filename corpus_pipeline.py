"""Preprocess raw documents into packed training sequences.

Each stage takes a SparkSession, the documents returned by the previous stage, and the source table
directory. All stages except the last preserve their input columns, regardless of column names or
null values. Texts are never truncated, and every stage accepts an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    crc32,
    size,
    struct,
    when,
    xxhash64,
)

from tillcast.llm.bpe import BytePairTokenizer
from tillcast.llm.corpus import read_table
from tillcast.llm.exact_dedup import drop_exact_duplicates
from tillcast.llm.near_dedup import drop_near_duplicates
from tillcast.llm.packing import chunk_documents, pack_best_fit
from tillcast.llm.pii import sanitize
from tillcast.llm.queries import read_training_labels
from tillcast.llm.toxicity import drop_toxic, train_toxicity_model
from tillcast.session import build_session
from tillcast.storage import files
from tillcast.storage.outputs import replacing
from tillcast.storage.workspace import resolve_output_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labels in `sf_dir`.

    Null and empty texts get the lowest score, and duplicate rows are kept or dropped together.
    If there are no labels, all rows are kept.
    """
    return drop_toxic(
        docs, train_toxicity_model(docs, read_training_labels(spark, sf_dir))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by lowest ID.

    Null and blank texts collapse into a single row, as does each set of duplicate rows.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID per near-duplicate group (Jaccard similarity >= 0.8 on 5-word shingles).

    Null and blank texts are never grouped and are kept. Duplicate rows collapse into one.
    """
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII in `text` and update `n_chars` for the affected rows.

    No rows are dropped. Null texts remain null, and duplicate rows are masked identically.
    """
    masked_df = sanitize(docs.select("text", struct(docs["*"]).alias("original")))
    updated_row = col("original").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        length = when(size("spans") > 0, length).otherwise(col("original.n_chars"))
        updated_row = updated_row.withField("n_chars", length)
    return masked_df.select(updated_row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token `ids`, checksum, sequence ID and offset.

    Every row is packed; a null or empty text yields only the end token. Other columns are dropped.
    """
    chunks_df = chunk_documents(docs, BytePairTokenizer(spark))
    return pack_best_fit(chunks_df.withColumn("ids_crc32", crc32("ids"))).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, writing each result as Parquet under `output`.

    Each stage's output is written atomically. Rerunning with the same `output` resumes after the
    last completed stage. Different input documents require a separate `output`.
    """
    output = resolve_output_folder(spark, output)
    docs = read_table(spark, sf_dir, "documents")
    row_hash = xxhash64(
        "doc_id", "_metadata.file_path", "_metadata.file_modification_time"
    )
    fingerprint = list(docs.agg(count("*"), bit_xor(row_hash)).first())
    if (
        files.get_or_create_json(spark, f"{output}/_source.json", lambda: fingerprint)
        != fingerprint
    ):
        raise ValueError(f"{output} holds a run on other documents")
    for name, stage in STAGES:
        if not files.exists(spark, path := f"{output}/{name}"):
            with replacing(spark, path) as staging_path:
                stage(spark, docs, sf_dir).write.parquet(staging_path)
        docs = spark.read.parquet(path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder for the table of each stage")
    args = parser.parse_args()
    run(build_session(), args.source, args.output)


if __name__ == "__main__":
    main()
