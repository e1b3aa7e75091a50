"""Byte-level BPE encoding and decoding as column functions.

Each task pre-tokenizes a block of texts, merges each distinct piece once (see `merge_trees`), and
reuses its token IDs for every occurrence. There is no shuffle, and only the vocabulary is broadcast.
"""

import json
import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import make_valid_utf8, octet_length
from tokenizers.pre_tokenizers import ByteLevel

from tillcast.llm.arrays import binary_array, concat_ranges
from tillcast.llm.merge_trees import NO_SYMBOL, MergeTable, merge_pieces
from tillcast.llm.texts import Texts, block_udf

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
ID_BYTES = 4
BLOCK_BYTES = 2**22

# Contraction suffixes that the byte-level pre-tokenizer splits off after an apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# Bytes that map to their own code point in a vocabulary file. The rest map to U+0100 onward.
PRINTABLE_BYTES = (*range(33, 127), *range(161, 173), *range(174, 256))

_CHAR_CLASS_EXAMPLES = ("a", "0", "!", "\t")
_WHITESPACE_CLASS = _CHAR_CLASS_EXAMPLES.index("\t")


class BytePairTokenizer:
    """BPE tokenizer whose output matches the `tokenizers` library for the same vocabulary file.

    IDs are packed as little-endian unsigned 32-bit integers, as in training shards. Special tokens
    are never added, but any found in the text are encoded as their IDs. Null is treated as empty.
    Rows are independent, so duplicate rows give duplicate results. Nothing is truncated or padded.

    Args:
        path: Path to a byte-level BPE file. Defaults to `DEFAULT_VOCABULARY` in `$TOKENIZER_DIR`.
            Only the driver reads it.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        vocab_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_VOCABULARY
        )
        self._vocabulary = spark.sparkContext.broadcast(read_vocabulary(vocab_path))

    def encode(self, text: Column) -> Column:
        return self._function(Codec.encode, "binary")(make_valid_utf8(text))

    def decode(self, ids: Column) -> Column:
        """Decode token IDs to text, skipping unknown IDs and replacing invalid UTF-8 with U+FFFD."""
        return _decode_utf8(self._function(Codec.decode, "binary")(ids))

    def round_trip(self, text: Column) -> Column:
        """Encode and decode in one Python worker, returning a struct of `ids` and `decoded` text."""
        round_trip_udf = self._function(Codec.round_trip, "ids binary, decoded binary")
        result = round_trip_udf(make_valid_utf8(text))
        return result.withField("decoded", _decode_utf8(result["decoded"]))

    def _function(
        self, method: Callable, return_type: str
    ) -> Callable[[Column], Column]:
        vocabulary = self._vocabulary

        def apply_codec(blocks: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = Codec(**vocabulary.value)
            return (method(codec, block) for block in blocks)

        return block_udf(apply_codec, return_type, BLOCK_BYTES)


def token_count(ids: Column) -> Column:
    return (octet_length(ids) / ID_BYTES).cast("long")


def _decode_utf8(data: Column) -> Column:
    return make_valid_utf8(data.cast("string"))


def read_vocabulary(path: Path) -> dict:
    """Load a vocabulary file as `Codec` arguments, rejecting anything but plain byte-level BPE."""
    config = json.loads(path.read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        model.get("ignore_merges"),
        *(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
    non_printable_bytes = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
    char_to_byte = {chr(byte): byte for byte in PRINTABLE_BYTES}
    char_to_byte |= {
        chr(256 + index): byte for index, byte in enumerate(non_printable_bytes)
    }
    vocab = model["vocab"]
    special_tokens = {token["content"].encode(): token["id"] for token in added_tokens}
    id_to_bytes = {
        token_id: token_bytes for token_bytes, token_id in special_tokens.items()
    }
    for token, token_id in vocab.items():
        if token_id not in id_to_bytes:
            id_to_bytes[token_id] = bytes(map(char_to_byte.get, token))
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    return {
        "byte_ids": np.array(
            [vocab[symbol] for symbol in sorted(char_to_byte, key=char_to_byte.get)]
        ),
        "merges": tuple(
            MergeTable.of([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs])
        ),
        "specials": special_tokens,
        # An extra empty entry after the highest ID is the fallback for unknown IDs.
        "spellings": pa.array(
            [id_to_bytes.get(n, b"") for n in range(max(id_to_bytes) + 2)]
        ),
    }


class Codec:
    """Encodes and decodes blocks of rows within a Spark task."""

    def __init__(
        self,
        byte_ids: np.ndarray,
        merges: tuple,
        specials: dict[bytes, int],
        spellings: pa.Array,
    ) -> None:
        self._byte_ids = byte_ids
        self._merges = MergeTable(*merges)
        self._specials = specials
        self._spellings = spellings
        longest_first = sorted(specials, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._splitter = ByteLevel(add_prefix_space=False)
        self._classes = {}

    def encode(self, block: pa.Array) -> pa.Array:
        texts = Texts.of(block)
        piece_offsets = self._piece_bounds(texts)
        pieces = binary_array(texts.data, piece_offsets).dictionary_encode()
        ids = Texts.of(self._encode_pieces(pieces.dictionary).take(pieces.indices))
        row_offsets = ids.bounds[np.searchsorted(piece_offsets, texts.bounds)]
        return binary_array(ids.data, row_offsets).cast(pa.binary())

    def decode(self, block: pa.Array) -> pa.Array:
        packed = Texts.of(block)
        if (packed.bounds % ID_BYTES).any():
            raise ValueError(f"ids must be packed in {ID_BYTES} bytes each")
        ids = np.minimum(np.frombuffer(packed.data, "<u4"), len(self._spellings) - 1)
        tokens = Texts.of(self._spellings.take(ids))
        return binary_array(tokens.data, tokens.bounds[packed.bounds // ID_BYTES]).cast(
            pa.binary()
        )

    def round_trip(self, block: pa.Array) -> pa.Array:
        ids = self.encode(block)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])

    def _encode_pieces(self, distinct_pieces: pa.Array) -> pa.Array:
        pieces = Texts.of(distinct_pieces)
        symbols = self._byte_ids[pieces.codes]
        special_tokens = pa.array(self._specials, pa.large_binary())
        for index in pc.indices_nonzero(
            pc.is_in(distinct_pieces, special_tokens)
        ).to_pylist():
            start, end = pieces.bounds[index : index + 2]
            symbols[start:end] = NO_SYMBOL
            symbols[start] = self._specials[pieces.data[start:end]]
        ids, offsets = merge_pieces(symbols, pieces.bounds, self._merges)
        return binary_array(ids.astype("<u4"), offsets * ID_BYTES)

    def _piece_bounds(self, texts: Texts) -> np.ndarray:
        """Return the byte-level split offsets between letters, numbers, symbols and whitespace."""
        codes = texts.codes
        classes = texts.classes(self._classify)
        spans = [match.span() for match in self._special.finditer(texts.data)]
        special_spans = np.array(spans, np.int64).reshape(-1, 2)
        is_hard_boundary = np.zeros(len(codes) + 1, bool)
        is_hard_boundary[texts.bounds] = is_hard_boundary[special_spans] = True
        is_boundary = is_hard_boundary.copy()
        is_boundary[1:-1] |= classes[1:] != classes[:-1]

        # Split off the last whitespace character before a word; attach it to the word if it is a space.
        is_whitespace = classes == _WHITESPACE_CLASS
        is_last_whitespace = (
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_hard_boundary[1:-1]
        )
        is_prefix_space = is_last_whitespace & (codes[:-1] == ord(" "))
        is_boundary[1:-1] &= ~is_prefix_space
        is_boundary[:-2] |= is_prefix_space
        whitespace_starts = np.flatnonzero(is_last_whitespace & ~is_prefix_space)
        while (is_continuation_byte := codes[whitespace_starts] >> 6 == 0b10).any():
            whitespace_starts -= is_continuation_byte
        is_boundary[whitespace_starts] = True

        apostrophes = np.flatnonzero((codes == ord("'")) & is_boundary[:-1])
        for suffix in CONTRACTIONS:
            ends = apostrophes + 1
            for byte in suffix:
                ends = ends[~is_hard_boundary[ends]]
                ends = ends[codes[ends] == byte] + 1
            is_boundary[ends - len(suffix)], is_boundary[ends] = False, True

        is_boundary[
            concat_ranges(
                special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
            )
        ] = False
        return np.flatnonzero(is_boundary)

    def _classify(self, character: str) -> int:
        """Classify a character using `tokenizers`, whose Unicode version defines letters and numbers."""
        if character not in self._classes:
            splits = [
                self._splitter.pre_tokenize_str(example + character)
                for example in _CHAR_CLASS_EXAMPLES
            ]
            self._classes[character] = [len(pieces) for pieces in splits].index(1)
        return self._classes[character]
