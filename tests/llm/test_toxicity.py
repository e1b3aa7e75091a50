"""Tests for the toxicity classifier. All sentences, including the insults, are synthetic."""

import pytest
from pyspark.sql.functions import col

from tests.comparison import collect_tuples
from tests.llm.corpora import (
    collect_row_counts,
    make_docs_df,
    assign_doc_ids,
    make_edge_case_rows,
    prose,
)
from tillcast.llm.corpus import read_table
from tillcast.llm.queries import toxicity_scores
from tillcast.llm.toxicity import IdentitySwapper, drop_toxic, train_toxicity_model


def train(spark, examples: list[tuple[str | None, int | None]], **options):
    labels_df = spark.createDataFrame(
        list(enumerate(y for _, y in examples)), "doc_id long, toxic int"
    )
    return train_toxicity_model(
        make_docs_df(spark, assign_doc_ids(x for x, _ in examples)),
        labels_df,
        **options,
    )


def score_texts(spark, model, texts: list[str | None]) -> list[float]:
    scored_df = make_docs_df(spark, assign_doc_ids(texts)).select(
        "doc_id", model.score(col("text")).alias("score")
    )
    return [score for _, score in collect_tuples(scored_df)]


def test_held_out_error_rates_are_within_bounds(spark, medium_shop):
    predictions_df = toxicity_scores(spark, medium_shop).join(
        read_table(spark, medium_shop, "labels"), "doc_id"
    )
    confusion_matrix = collect_row_counts(
        predictions_df.filter("held_out"), ["toxic", "predicted"]
    )
    assert confusion_matrix[1, 1] >= confusion_matrix[1, 0]
    assert confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]


def test_counterfactual_pairing_removes_identity_term_bias(spark):
    examples = [
        (f"{prose(n, 6)} gay {'nitwit' if n % 4 else prose(-n, 1)}", 1)
        for n in range(60)
    ]
    examples += [(f"{prose(n, 6)} straight neighbour", 0) for n in range(100, 300)]
    texts = ["my gay friend", "my straight friend", "you nitwit"]
    baseline_scores = score_texts(
        spark, train(spark, examples, pairing_weight=0), texts
    )
    paired_scores = score_texts(spark, train(spark, examples), texts)
    assert baseline_scores[0] > 0.7 > baseline_scores[1]
    assert paired_scores[0] == pytest.approx(paired_scores[1], abs=0.02)
    assert paired_scores[0] < 0.2 and paired_scores[2] > 0.7


def test_swaps_change_whole_identity_terms_only():
    swapper = IdentitySwapper([("red", "green", "blue")])
    swapped_texts = {swapper.swap("Red, redder, bored", i) for i in range(2)}
    assert swapped_texts == {"green, redder, bored", "blue, redder, bored"}


def test_drops_long_text_with_trailing_insult_and_keeps_edge_case_rows(spark):
    examples = [
        (prose(n, 20) + " nitwits" * (n % 5 == 0), int(n % 5 == 0)) for n in range(200)
    ]
    model = train(spark, [*examples, (None, 0), ("nitwits", None)], max_examples=150)
    expected_df = make_docs_df(spark, make_edge_case_rows())
    filtered_df = drop_toxic(
        make_docs_df(
            spark, [*make_edge_case_rows(), (1, f"{prose(1, 50_000)} NITWITTED!")]
        ),
        model,
    )
    assert collect_row_counts(filtered_df, filtered_df.columns) == collect_row_counts(
        expected_df, expected_df.columns
    )
    assert drop_toxic(make_docs_df(spark, []), model).collect() == []


def test_scores_are_constant_when_training_data_lacks_a_class(spark):
    assert score_texts(spark, train(spark, []), ["any", None]) == [0.5, 0.5]
    text_score, null_score = score_texts(
        spark, train(spark, [("fine", 0), ("good", 0)]), ["any", None]
    )
    assert text_score == null_score < 0.1
