"""A toxicity classifier regularized against identity bias with counterfactual logit pairing.

The model is a logistic regression on the presence of words and word stems. Each labelled text with
an identity term is paired with copies that mention other groups, and the squared logit difference
is added to the loss (Garg et al., "Counterfactual Fairness in Text Classification through
Robustness", 2019). Weights are non-negative, so adding harmless text cannot lower a score.
"""

import re
import zlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    greatest,
    lit,
    log,
    make_valid_utf8,
    xxhash64,
)

from tillcast.llm.arrays import binary_array
from tillcast.llm.corpus import bounded_sample, get_max_labels, text_or_empty
from tillcast.llm.logistic import fit_paired_logistic, sigmoid
from tillcast.llm.texts import (
    Texts,
    block_udf,
    stem_terms,
    term_presence,
    iter_text_blocks,
)
from tillcast.storage.workspace import scratch_tables

THRESHOLD = 0.7
STEM_LENGTHS = range(3, 8)
SWAPS_PER_TEXT = 3

# Terms for demographic groups. Terms in the same tuple are grammatically interchangeable.
IDENTITY_TERMS = (
    ("gay", "lesbian", "bisexual", "straight", "queer", "transgender", "nonbinary"),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    ("black", "white", "asian", "latino", "arab", "african", "european", "indigenous"),
    ("american", "mexican", "chinese", "indian", "russian", "nigerian", "turkish"),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("deaf", "blind", "disabled", "autistic", "elderly"),
)


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression over lowercase words and stems. Stems have a `*` suffix."""

    weights: Mapping[str, float]
    bias: float

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is toxic. Null and empty texts score lowest."""

        def toxicity(blocks: Iterator[pa.Array]) -> Iterator[pa.Array]:
            features = pa.array(list(self.weights), pa.string())
            weights = np.array(list(self.weights.values()))
            for block in blocks:
                _, row_idx, feature_idx = term_presence(
                    Texts.of(block), _term_forms, features
                )
                yield pa.array(
                    sigmoid(
                        self.bias
                        + np.bincount(row_idx, weights[feature_idx], len(block))
                    )
                )

        return block_udf(toxicity, "double")(make_valid_utf8(text))


def drop_toxic(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return rows scoring below the threshold, unchanged. Duplicates are all kept or all dropped.

    Only the `text` column is scored, without truncation. Null text is treated as empty, and an
    empty input returns an empty DataFrame.
    """
    return docs_df.filter(model.score(text_or_empty()) < threshold)


class IdentitySwapper:
    """Generates counterfactual texts by substituting identity terms."""

    def __init__(
        self, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
    ) -> None:
        self._others = {
            term.lower(): [*group[i + 1 :], *group[:i]]
            for group in identity_terms
            for i, term in enumerate(group)
            if len(group) > 1
        }

    def mentions(self, texts: Texts) -> list[int]:
        """Return the indices of the texts that contain an identity term."""
        vocabulary = pa.array(self._others, pa.string())
        _, row_idx, _ = term_presence(texts, lambda terms: [terms], vocabulary)
        return np.unique(row_idx).tolist()

    def swap(self, text: str, variant: int) -> str:
        """Replace every identity term, choosing deterministically from `text` and `variant`."""
        choice = zlib.crc32(text.encode()) + variant

        def replace_term(match: re.Match) -> str:
            alternatives = self._others.get(match[0].lower())
            return (
                alternatives[choice % len(alternatives)] if alternatives else match[0]
            )

        return re.sub(r"[^\W_]+", replace_term, text)


def train_toxicity_model(
    docs_df: DataFrame,
    labels: DataFrame,
    *,
    swapper: IdentitySwapper = IdentitySwapper(),
    pairing_weight: float = 1.0,
    max_examples: int = 50_000,
    max_features: int = 2_048,
) -> ToxicityModel:
    """Train on the documents in `docs_df` that have a 0/1 value in the `toxic` column of `labels`.

    Examples are deduplicated by text and labelled toxic if any duplicate is. With no labels, every
    text scores 0.5. With a single class, every text gets the same score, close to that class.

    Args:
        pairing_weight: Weight of the squared logit difference penalty; 0 disables logit pairing.
        max_examples: Maximum number of labelled IDs to train on, sampled by hash. Only one bit
            per feature is collected to the driver for each example and its counterfactuals.
        max_features: Maximum number of words and stems to keep, most informative first.
    """
    texts_df = docs_df.select("doc_id", make_valid_utf8(text_or_empty()).alias("text"))
    sampled_labels_df = bounded_sample(get_max_labels(labels, "toxic"), max_examples)
    sample_df = texts_df.join(broadcast(sampled_labels_df), "doc_id")
    with scratch_tables(docs_df.sparkSession) as materialize:
        examples_df = materialize(
            sample_df.groupBy("text").agg(F.max("label").alias("label"))
        )
        features = _select_features(examples_df, max_features)
        encoded = _encode_feature_bits(examples_df, features, swapper).toArrow()
    encoded = encoded.sort_by(
        [("checksum", "ascending"), ("bits", "ascending")]
    ).combine_chunks()

    def to_bit_matrix(column: pa.ChunkedArray) -> np.ndarray:
        return Texts.of(column.combine_chunks()).codes.reshape(
            len(column), -(-len(features) // 8)
        )

    bits = to_bit_matrix(encoded["bits"])
    originals = bits[pc.list_parent_indices(encoded["swaps"]).to_numpy()]
    pairs = originals, to_bit_matrix(pc.list_flatten(encoded["swaps"]))
    weights, bias = fit_paired_logistic(
        bits, encoded["label"].to_numpy(), pairs, pairing_weight
    )
    return ToxicityModel(
        {name: w for name, w in zip(features, weights.tolist()) if w}, bias
    )


def _term_forms(terms: pa.Array) -> list[pa.Array]:
    return [terms, *(stem_terms(terms, length) for length in STEM_LENGTHS)]


def _select_features(examples_df: DataFrame, max_features: int) -> list[str]:
    """Select the top features with an above-average toxic rate, ranked by log-likelihood ratio."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            features, row_idx, feature_idx = term_presence(
                Texts.of(block["text"]), _term_forms
            )
            toxic_counts = np.bincount(
                feature_idx, block["label"].to_numpy()[row_idx], len(features)
            )
            text_counts = np.bincount(feature_idx, minlength=len(features))
            yield pa.record_batch(
                {
                    "feature": features,
                    "toxic": toxic_counts.astype(int),
                    "texts": text_counts,
                }
            )

    base_rate = examples_df.agg(avg("label")).first()[0]
    if base_rate in (None, 0, 1):
        return []
    toxic_count = col("toxic")
    text_count = col("texts")
    log_likelihood_ratio = sum(
        observed * log(greatest(observed, lit(1)) / (text_count * prior))
        for observed, prior in (
            (toxic_count, base_rate),
            (text_count - toxic_count, 1 - base_rate),
        )
    )
    top_features_df = (
        examples_df.mapInArrow(count_features, "feature string, toxic long, texts long")
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
        .filter((toxic_count > 1) & (toxic_count > text_count * base_rate))
        .orderBy(log_likelihood_ratio.desc(), "feature")
        .limit(max_features)
    )
    return [row.feature for row in top_features_df.collect()]


def _encode_feature_bits(
    examples_df: DataFrame, features: list[str], swapper: IdentitySwapper
) -> DataFrame:
    """Encode each example's `label`, feature bitset (`bits`) and counterfactuals (`swaps`)."""

    def to_bitsets(texts: pa.Array) -> pa.Array:
        _, row_idx, feature_idx = term_presence(
            Texts.of(texts), _term_forms, pa.array(features, pa.string())
        )
        bits = np.zeros((len(texts), -(-len(features) // 8)), np.uint8)
        np.bitwise_or.at(
            bits, (row_idx, feature_idx // 8), (1 << feature_idx % 8).astype(np.uint8)
        )
        offsets = np.arange(len(texts) + 1) * bits.shape[1]
        return binary_array(bits.tobytes(), offsets).cast(pa.binary())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            texts, swap_counts, swaps = (
                block["text"],
                np.zeros(len(block) + 1, np.int32),
                [],
            )
            for i in swapper.mentions(Texts.of(texts)):
                swaps += [
                    swapper.swap(texts[i].as_py(), variant)
                    for variant in range(SWAPS_PER_TEXT)
                ]
                swap_counts[i + 1] = SWAPS_PER_TEXT
            swap_bitsets = pa.ListArray.from_arrays(
                swap_counts.cumsum(), to_bitsets(pa.array(swaps, pa.string()))
            )
            columns = [
                block["checksum"],
                block["label"],
                to_bitsets(texts),
                swap_bitsets,
            ]
            yield pa.record_batch(columns, ["checksum", "label", "bits", "swaps"])

    schema = "checksum long, label int, bits binary, swaps array<binary>"
    return examples_df.withColumn("checksum", xxhash64("text")).mapInArrow(
        encode, schema
    )
