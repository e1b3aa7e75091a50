"""Redact PII and the co-occurring terms that could be used to re-identify it.

Masking an address is of little use if the surname beside it occurs nowhere else. Following Sánchez
and Batet, "C-sanitized: A privacy model for document redaction and sanitization" (2016), a term t
discloses the fraction PMI(c; t) / IC(c) of the information in a protected entity c:

    PMI(c; t) = log(p(c, t) / (p(c) p(t)))        IC(c) = -log p(c)

Probabilities are relative document frequencies, so a term and an entity co-occur whenever they are
in the same document, regardless of position. A term that reaches the disclosure threshold is
replaced by its first generalisation below the threshold, or removed if there is none.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    desc,
    exp,
    explode,
    log,
    make_valid_utf8,
    monotonically_increasing_id,
    size,
    xxhash64,
)

from tillcast.llm.corpus import row_struct, text_or_empty
from tillcast.llm.identifiers import (
    IDENTIFIER_PATTERNS,
    IdentifierPattern,
    Span,
    find_spans,
)
from tillcast.llm.texts import (
    Texts,
    block_udf,
    stem_terms,
    term_presence,
    iter_text_blocks,
)
from tillcast.operators.skew import salted_join
from tillcast.storage.workspace import StoreFn, as_table, scratch_tables

TERM_KIND = "term"
STEM_LENGTH = 3
COUNTING_BLOCK_BYTES = 2**22
# Broadcast the counts of this many top concepts to reduce shuffling. All other counts are joined.
COMMON_CONCEPTS = 100_000

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


@dataclass(frozen=True)
class PrivacyPolicy:
    """The identifiers to protect and the disclosure limits for co-occurring terms.

    Attributes:
        max_disclosure: A term is sanitised if it discloses at least this fraction of an entity's
            information.
        min_contexts: Minimum number of distinct texts in which a term and an entity must co-occur.
            Values above 1 preserve rare words that co-occur by chance, but also miss names that
            are mentioned only once.
        taxonomy: Lowercase mapping from terms to broader terms, such as "lyon" to "france";
            serialised with each task. Unmapped terms are generalised to their first three
            characters, such as 90210 to 902*.
    """

    identifiers: Sequence[IdentifierPattern] = IDENTIFIER_PATTERNS
    max_disclosure: float = 0.9
    min_contexts: int = 1
    taxonomy: Mapping[str, str] = field(default_factory=dict)

    def generalisations(self, terms: pa.Array) -> list[pa.Array]:
        """Return the terms, then each generalisation level, with null past the end of a chain."""
        narrow_terms = pa.array(self.taxonomy.keys(), pa.string())
        broad_terms = pa.array(self.taxonomy.values(), pa.string())
        parents = broad_terms.take(pc.index_in(terms, narrow_terms))
        levels = [terms, pc.coalesce(parents, stem_terms(terms, STEM_LENGTH))]
        while (
            next_level := broad_terms.take(pc.index_in(levels[-1], narrow_terms))
        ).null_count < len(terms):
            if len(levels) > len(narrow_terms) + 1:
                raise ValueError("the taxonomy has a cycle")
            levels.append(next_level)
        return levels


def sanitize(docs: DataFrame, policy: PrivacyPolicy = PrivacyPolicy()) -> DataFrame:
    """Return all rows and columns, with sanitised `text` and the `spans` changed in the original.

    Each entity is masked with its kind, such as `[EMAIL]`. A disclosing term, of kind "term", is
    replaced throughout the documents where it co-occurs with that entity. Documents without
    entities are unchanged, and null text stays null. Spans are ordered by start and then by kind;
    overlapping spans are all listed but masked once. Duplicate rows count as separate documents
    and get the same result. Existing columns with an output column's name are overwritten, and
    empty input returns no rows.
    """
    text = make_valid_utf8(text_or_empty())
    annotated_df = docs.select(
        row_struct(docs), _detect_entity_spans(text, policy).alias("spans")
    )
    row_id = monotonically_increasing_id()
    pii_df = as_table(
        annotated_df.filter(size("spans") > 0).withColumn("number", row_id)
    )
    with scratch_tables(docs.sparkSession) as store:
        texts = docs.select(text.alias("text"))
        disclosing_df = as_table(
            _find_disclosing_concepts(texts, pii_df, policy, store)
        )
    sanitised = _sanitise_text(
        _unredacted_text(), col("spans"), col("revealing"), policy
    )
    updated_row = (
        col("row")
        .withField("text", sanitised["text"])
        .withField("spans", sanitised["spans"])
    )
    sanitised_df = pii_df.join(disclosing_df, "number", "left").select(
        updated_row.alias("row")
    )
    clean_df = annotated_df.filter(size("spans") == 0).select(
        col("row").withField("spans", col("spans"))
    )
    return sanitised_df.union(clean_df).select("row.*")


def _unredacted_text() -> Column:
    return make_valid_utf8(col("row.text").cast("string"))


def _detect_entity_spans(text: Column, policy: PrivacyPolicy) -> Column:
    def detect_spans(blocks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in blocks:
            spans_by_row = find_spans(block, policy.identifiers)
            yield pa.array(
                [spans_by_row.get(row, []) for row in range(len(block))],
                _SPANS_ARROW_TYPE,
            )

    # Mark as nondeterministic so the optimiser does not run the UDF in both filter and projection.
    return block_udf(detect_spans, _SPANS_SCHEMA).asNondeterministic()(text)


def _find_disclosing_concepts(
    texts: DataFrame, pii_df: DataFrame, policy: PrivacyPolicy, store: StoreFn
) -> DataFrame:
    """Collect the terms and generalisations that disclose each row's entities into `revealing`.

    Rows with no disclosing concepts are omitted.
    """
    information_content = log(texts.count() / col("with_entity"))
    # A concept above this document frequency is safe even if it is in all of the entity's
    # documents. Add 1 so that rounding cannot exclude a concept exactly at the threshold.
    max_doc_freq = (
        col("with_entity") * exp((1 - policy.max_disclosure) * information_content) + 1
    )
    entities_df = store(
        _aggregate_entities(store(_entity_mentions(pii_df, policy)), store)
    )
    concepts_df = store(_compute_document_frequencies(texts, policy))
    docs = pii_df.select("number", _unredacted_text().alias("text")).join(
        entities_df.groupBy("number").agg(F.max(max_doc_freq).alias("reach")), "number"
    )
    cooccurrences_df = _find_rare_concepts(docs, concepts_df, policy).join(
        entities_df, "number"
    )
    cooccurrences_df = store(
        cooccurrences_df.filter(col("with_concept") <= max_doc_freq)
    )
    pairs_df = cooccurrences_df.groupBy(
        "entity", "concept", "with_entity", "with_concept"
    ).agg(count("*").alias("with_both"), count_distinct("context").alias("contexts"))
    pmi = log(col("with_both") / col("with_concept")) + information_content
    meets_threshold = (information_content > 0) & (
        pmi >= policy.max_disclosure * information_content
    )
    is_disclosing = meets_threshold & (col("contexts") >= policy.min_contexts)
    join_keys = ["entity", "concept"]
    pairs_df = store(pairs_df.filter(is_disclosing).select(*join_keys, "with_both"))
    disclosing_df = salted_join(
        cooccurrences_df.select("number", *join_keys),
        pairs_df,
        join_keys,
        size="with_both",
    )
    return disclosing_df.groupBy("number").agg(
        collect_set("concept").alias("revealing")
    )


def _aggregate_entities(mentions_df: DataFrame, store: StoreFn) -> DataFrame:
    """Return each `entity` in each row, with its document frequency as `with_entity`.

    Entities in the same set of documents are disclosed by the same terms. They are merged under a
    checksum of that set, to avoid cross joining every address in a directory with every name.
    """
    checksum = concat_ws(":", count("*"), F.min("number"), bit_xor(xxhash64("number")))
    counts_df = mentions_df.groupBy("name").agg(
        checksum.alias("entity"), count("*").alias("with_entity")
    )
    joined_df = salted_join(mentions_df, store(counts_df), ["name"], size="with_entity")
    return joined_df.drop("name").distinct()


def _find_rare_concepts(
    docs: DataFrame, concepts_df: DataFrame, policy: PrivacyPolicy
) -> DataFrame:
    """Return each `concept` in a row's full text with document frequency at most its `reach`."""
    top_concepts_df = concepts_df.orderBy(desc("with_concept")).limit(COMMON_CONCEPTS)
    top_concepts_bc = docs.sparkSession.sparkContext.broadcast(
        top_concepts_df.toArrow()
    )

    def extract_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, COUNTING_BLOCK_BYTES):
            concepts, row_indices, concept_indices = term_presence(
                Texts.of(block["text"]), policy.generalisations
            )
            lookup_indices = pc.index_in(
                concepts, top_concepts_bc.value["concept"].combine_chunks()
            )
            min_doc_freqs = (
                top_concepts_bc.value["with_concept"]
                .take(lookup_indices)
                .fill_null(1)
                .to_numpy()
            )
            is_candidate = (
                min_doc_freqs[concept_indices] <= block["reach"].to_numpy()[row_indices]
            )
            candidate_rows = block.drop_columns("text").take(row_indices[is_candidate])
            yield candidate_rows.append_column(
                "concept", concepts.take(concept_indices[is_candidate])
            )

    candidates_df = docs.select(
        "number", "reach", xxhash64("text").alias("context"), "text"
    ).mapInArrow(
        extract_candidates, "number long, reach double, context long, concept string"
    )
    joined_df = salted_join(
        candidates_df, concepts_df, ["concept"], size="with_concept"
    )
    return joined_df.filter(col("with_concept") <= col("reach")).drop("reach")


def _compute_document_frequencies(texts: DataFrame, policy: PrivacyPolicy) -> DataFrame:
    """Count the documents that contain each `concept`, directly or through a narrower term."""

    def count_concepts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, COUNTING_BLOCK_BYTES):
            concepts, _, concept_indices = term_presence(
                Texts.of(block["text"]), policy.generalisations
            )
            yield pa.record_batch(
                {"concept": concepts, "count": np.bincount(concept_indices)}
            )

    counts_df = texts.mapInArrow(count_concepts, "concept string, count long")
    return counts_df.groupBy("concept").agg(F.sum("count").alias("with_concept"))


def _non_entity_terms(text: str, spans: list[Span]) -> tuple[list[Span], pa.Array]:
    """Return the spans and lowercase text of the terms that do not overlap an entity."""
    entity_mask = bytearray(len(text))
    for span in spans:
        entity_mask[span.start : span.end] = b"\1" * (span.end - span.start)
    terms = [
        term
        for term in re.finditer(r"[^\W_]+", text)
        if entity_mask.find(1, *term.span()) < 0
    ]
    lowercase_terms = pc.utf8_lower(pa.array([term[0] for term in terms], pa.string()))
    return [Span(TERM_KIND, *term.span()) for term in terms], lowercase_terms


def _entity_mentions(pii_df: DataFrame, policy: PrivacyPolicy) -> DataFrame:
    """Return the canonical `name` of each distinct entity in each row."""
    normalisers = {
        identifier.kind: identifier.canonical for identifier in policy.identifiers
    }

    def get_canonical_names(text: str, spans: list[Span]) -> list[str]:
        return sorted(
            {
                f"{kind}:{normalisers[kind](text[start:end])}"
                for kind, start, end in spans
            }
        )

    def extract_entity_names(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = (
            get_canonical_names(text.as_py(), _parse_spans(row_spans))
            for text, row_spans in zip(texts, spans)
        )
        return pa.array(rows, pa.list_(pa.string()))

    names = arrow_udf(extract_entity_names, "array<string>")(
        _unredacted_text(), col("spans")
    )
    return pii_df.select("number", explode(names).alias("name"))


def _sanitise_text(
    text: Column, spans: Column, disclosing_terms: Column, policy: PrivacyPolicy
) -> Column:
    def build_replacements(disclosing_terms: list[str]) -> dict[str, str]:
        levels = policy.generalisations(pa.array(disclosing_terms))
        unsafe_terms = set(disclosing_terms)
        return {
            term: next(
                (form for form in forms if form and form not in unsafe_terms),
                "[REMOVED]",
            )
            for term, *forms in zip(*(level.to_pylist() for level in levels))
        }

    def sanitise_row(
        text: str, spans: list[Span], disclosing_terms: list[str] | None
    ) -> tuple:
        masks = {span: f"[{span.kind.upper()}]" for span in spans}
        if disclosing_terms:
            replacements = build_replacements(disclosing_terms)
            term_spans, terms = _non_entity_terms(text, spans)
            masks |= {
                term_span: replacements[term]
                for term_span, term in zip(term_spans, terms.to_pylist())
                if term in replacements
            }
        spans, parts, cursor = sorted(masks, key=lambda span: span.start), [], 0
        for span in spans:
            if span.start >= cursor:
                parts += [text[cursor : span.start], masks[span]]
            cursor = max(cursor, span.end)
        return "".join([*parts, text[cursor:]]), spans

    def sanitise_batch(
        texts: pa.Array, spans: pa.Array, disclosing_terms: pa.Array
    ) -> pa.Array:
        rows = (
            sanitise_row(text.as_py(), _parse_spans(row_spans), terms.as_py())
            for text, row_spans, terms in zip(texts, spans, disclosing_terms)
        )
        return pa.array(
            rows, pa.struct({"text": pa.string(), "spans": _SPANS_ARROW_TYPE})
        )

    return arrow_udf(sanitise_batch, f"text string, spans {_SPANS_SCHEMA}")(
        text, spans, disclosing_terms
    )


def _parse_spans(spans: pa.ListScalar) -> list[Span]:
    return [Span(**span) for span in spans.as_py()]
