"""End-to-end tests of the chained corpus pipeline stages. Insults and addresses are synthetic."""

import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from tests.comparison import collect_tuples
from tests.llm.corpora import (
    Rows,
    collect_row_counts,
    apply_random_edits,
    make_docs_df,
    assign_doc_ids,
    make_edge_case_rows,
    prose,
)


def write_corpus(spark, folder, rows: Rows) -> str:
    docs_df = make_docs_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs_df.write.parquet(f"{folder}/documents.parquet")
    labels_df = docs_df.select(
        "doc_id", col("text").contains("nitwit").cast("int").alias("toxic")
    )
    labels_df.write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_applies_all_stages_and_resumes_after_interruption(
    spark, tmp_path, interrupt, tokenizer
):
    rows = assign_doc_ids(
        prose(100 + n, 200) + " nitwit" * (n >= 60) for n in range(90)
    )
    rows += [
        (100, rows[0][1] + "\n"),
        (101, apply_random_edits(rows[1][1], 1, 2)),
        (102, "bade me@host.example"),
    ]
    source = write_corpus(spark, tmp_path / "source", rows + make_edge_case_rows())
    output = f"{tmp_path}/output"
    interrupt(corpus_pipeline, "sanitize")
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, source, output)
    interrupt(corpus_pipeline, "drop_near_duplicates")
    packed_df = corpus_pipeline.run(spark, source, output)

    tables = [spark.read.parquet(f"{source}/documents.parquet")]
    tables += [
        spark.read.parquet(f"{output}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(table.dtypes == tables[0].dtypes for table in tables)
    id_counts = [collect_row_counts(table, ["doc_id"]) for table in tables]
    toxic_ids, duplicate_ids, near_duplicate_ids, pii_dropped_ids = (
        {n for (n,) in a - b} for a, b in zip(id_counts, id_counts[1:])
    )
    assert toxic_ids == set(range(60, 90))
    assert duplicate_ids == {0, 1001, 1002, 1005, 1006, None}
    assert (near_duplicate_ids, pii_dropped_ids) == ({101, 2**62}, set())
    assert collect_tuples(tables[-1].filter("doc_id = 102"), "n_chars", "spans") == [
        (12, "own")
    ]
    assert (
        collect_row_counts(packed_df.filter("piece = 0"), ["doc_id"]) == id_counts[-1]
    )
    assert (
        packed_df.filter("doc_id = 102").select(tokenizer.decode(col("ids"))).first()[0]
        == "bade [EMAIL]!"
    )

    with pytest.raises(ValueError, match="other documents"):
        corpus_pipeline.run(
            spark, write_corpus(spark, tmp_path / "other", rows), output
        )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
