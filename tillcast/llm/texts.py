"""Texts inside a task: blocks of bounded size that are cut into words without a Python loop."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tillcast.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_array,
    lengths_to_offsets,
    distinct,
    read_at_byte_offsets,
    lengths_to_row_indices,
    concat_ranges,
    run_start_mask,
    mix64,
)

BLOCK_BYTES = 2**21
ROW_BYTES = 64

_NOT_WHITE_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

TermFormsFn = Callable[[pa.Array], list[pa.Array]]


@dataclass(frozen=True)
class Texts:
    """Byte strings end to end: string `i` is `data[bounds[i]:bounds[i + 1]]`."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            data[bounds[0] : bounds[-1]].to_pybytes() if data else b"",
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def codes(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)

    def lower(self) -> "Texts":
        """A to Z in lower case."""
        return Texts(self.data.lower(), self.bounds)

    def classes(self, classify: Callable[[str], int]) -> np.ndarray:
        """The class, from 0 to 255, of the UTF-8 character that each byte belongs to."""
        table = bytes(classify(chr(byte)) if byte < 128 else 0 for byte in range(256))
        classes = np.frombuffer(bytearray(self.data.translate(table)), np.uint8)
        wide = np.flatnonzero(self.codes >= 128)
        points = np.frombuffer(
            self.codes[wide].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        by_point = np.zeros(points.max(initial=0) + 1, np.uint8)
        for point in distinct(points).tolist():
            by_point[point] = classify(chr(point))
        classes[wide] = np.repeat(
            by_point[points], 2 + (points >= 0x800) + (points >= 0x10000)
        )
        return classes

    def words(self) -> "Words":
        """The runs of anything but ASCII white space."""
        return Words(self, np.frombuffer(self.data.translate(_NOT_WHITE_SPACE), bool))

    def terms(self) -> "Words":
        """The runs of letters and digits."""
        return Words(self, self.classes(str.isalnum).view(bool))


class Words:
    """The runs of marked bytes in some texts, of which text `i` has `counts[i]`."""

    def __init__(self, texts: Texts, inside: np.ndarray) -> None:
        joined = np.zeros(len(inside) + 1, bool)
        joined[1:-1] = inside[1:] & inside[:-1]
        joined[texts.bounds] = False
        self._texts, self._inside = texts, inside
        self.starts = np.flatnonzero(inside & ~joined[:-1])
        self.lengths = np.flatnonzero(inside & ~joined[1:]) + 1 - self.starts
        self.counts = np.diff(np.searchsorted(self.starts, texts.bounds))

    def encoded(self) -> tuple[pa.Array, np.ndarray]:
        """The distinct words, and each word's place among them."""
        words = binary_array(
            self._texts.codes[self._inside], lengths_to_offsets(self.lengths)
        )
        encoded = words.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, taken eight bytes at a time."""
        numbers = read_at_byte_offsets(self._texts.data, "<u8")
        heads = numbers[self.starts] & _PREFIX_MASKS[np.minimum(self.lengths, 8)]
        hashes = mix64(heads) + self.lengths.view(np.uint64) * GOLDEN_RATIO_64
        long = np.flatnonzero(self.lengths > 8)
        extra = (self.lengths[long] - 1) // 8
        word = np.repeat(long, extra)
        skip = 8 * concat_ranges(np.ones_like(long), extra)
        wanted = _PREFIX_MASKS[np.minimum(self.lengths[word] - skip, 8)]
        tails = mix64(
            (numbers[self.starts[word] + skip] & wanted)
            + skip.view("u8") * GOLDEN_RATIO_64
        )
        np.add.at(hashes, word, tails)
        return hashes


def term_presence(
    texts: Texts, forms: TermFormsFn, vocabulary: pa.Array | None = None
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Which texts hold which forms of a term: a vocabulary and the sorted (text, entry) pairs.

    Args:
        forms: Maps lower-case terms to parallel arrays of their forms, null where there is none.
        vocabulary: The forms to look for; all that occur if it is not given.
    """
    terms = texts.terms()
    spellings, codes = terms.encoded()
    variants = forms(pc.utf8_lower(spellings.cast(pa.string())))
    if vocabulary is None:
        encoded = pa.concat_arrays(variants).dictionary_encode()
        vocabulary = encoded.dictionary
        entries = encoded.indices
    else:
        entries = pc.index_in(pa.concat_arrays(variants), vocabulary)
    entries = entries.fill_null(-1).to_numpy().reshape(len(variants), len(spellings))
    listed = (entries >= 0).any(axis=0)[codes]
    found = entries[:, codes[listed]]
    pairs = distinct(
        (lengths_to_row_indices(terms.counts)[listed] << 32 | found)[found >= 0]
    )
    return vocabulary, pairs >> 32, pairs & 0xFFFFFFFF


def stem_terms(terms: pa.Array, length: int) -> pa.Array:
    """The first characters of each term and a star; null for terms that are no longer."""
    stem = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(terms, 0, length), "*", ""
    )
    return pc.if_else(pc.greater(pc.utf8_length(terms), length), stem, None)


def block_slices(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> list[slice]:
    """Cut a column into runs of whole rows of about `block_bytes`, which bounds a task's memory."""
    sizes = (
        pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    )
    firsts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // block_bytes)
    )
    return [slice(*cut) for cut in pairwise([*firsts.tolist(), len(column)])]


def iter_text_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """A task's rows in the `block_slices` of their column `text`."""
    return (
        batch[rows]
        for batch in batches
        for rows in block_slices(batch["text"], block_bytes)
    )


def block_udf(
    compute: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[[Column], Column]:
    """A column function from a generator that turns each block of a task into one value per row."""

    def over_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from compute(
            batch[rows]
            for batch in batches
            for rows in block_slices(batch, block_bytes)
        )

    over_blocks.__name__ = compute.__name__
    return arrow_udf(over_blocks, return_type)
