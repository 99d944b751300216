"""Tokenize documents and split their token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
import re
import string
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from txnlab.llm.tables import valid_text_or_empty
from txnlab.llm.tasks import iter_text_slices
from txnlab.workers import distribute_library

ID_BYTES = 4

# Bytes of text encoded per batch. Larger batches deduplicate more words but use more memory.
_BATCH_BYTES = 8 << 20
_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)

# Pipeline of a lowercasing word-level BPE, which tokenizes each word independently of its context.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


class TextEncoder:
    """Encodes text as little-endian 32-bit token ids using a tokenizer's JSON ``definition``.

    No special tokens are added, and nothing is truncated or padded. If the definition shows
    that words are encoded independently, each distinct word is encoded only once per batch.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition

    def __reduce__(self):
        return TextEncoder, (self._definition,)

    def encode(self, texts: list[str]) -> pa.BinaryArray:
        """Return each text's serialized token ids, identical to tokenizing the text as a whole."""
        if not self._words_are_independent:
            return pa.array(map(self._encode_text, texts), pa.binary())
        words = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        offsets = words.offsets
        words = words.values.dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return pc.binary_join(pa.ListArray.from_arrays(offsets, ids), b"")

    def _encode_text(self, text: str) -> bytes:
        return _serialize_ids(
            self._tokenizer.encode(text, add_special_tokens=False).ids
        )

    def _encode_words(self, words: pa.StringArray) -> pa.BinaryArray:
        """Encode words, with a fast path for Latin letters followed by optional punctuation.

        Most words have this form, and their letters need only BPE merges, not the full pipeline.
        """
        suffixes = pc.utf8_ltrim(words, _LATIN_LETTERS)
        is_latin_word = pc.equal(pc.ascii_rtrim(suffixes, string.punctuation), "")
        letters = pc.utf8_lower(
            pc.if_else(is_latin_word, pc.ascii_rtrim(words, string.punctuation), "")
        )
        pre_tokenize = ByteLevel(
            add_prefix_space=False, use_regex=False
        ).pre_tokenize_str
        byte_level_map = {
            ord(letter): pre_tokenize(letter)[0][0] for letter in _LATIN_LETTERS
        }
        tokenize = self._tokenizer.model.tokenize

        def apply_bpe(word: str) -> bytes:
            tokens = tokenize(
                word if word.isascii() else word.translate(byte_level_map)
            )
            return _serialize_ids([token.id for token in tokens])

        remainder_ids = _encode_with_dedup(
            self._encode_text, pc.if_else(is_latin_word, suffixes, words)
        )
        return pc.binary_join_element_wise(
            _encode_with_dedup(apply_bpe, letters), remainder_ids, b""
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _words_are_independent(self) -> bool:
        config = json.loads(self._definition)
        return (
            (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers")
            == _WORD_PRE_TOKENIZERS
            and all(
                re.fullmatch(r"<\|\w+\|>", token["content"])
                for token in config["added_tokens"]
            )
        )


def tokenize_into_pieces(
    docs: DataFrame, encoder: TextEncoder, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the token ids into pieces.

    Returns rows ``(doc_id, piece, start, length, ids)``. Only documents with more than
    ``max_length`` ids are split, and only the last piece may be shorter than that. A null or empty
    text yields one piece containing ``end_id``. Every input row produces its own pieces, including
    duplicates and rows with a null id; other columns are ignored.
    """
    distribute_library(docs.sparkSession)
    schema = StructType.fromDDL(
        "doc_id long, piece int, start long, length long, ids binary"
    )
    arrow_schema = to_arrow_schema(schema)
    end_id_bytes = _serialize_ids([end_id])

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = iter(batch["doc_id"].to_pylist())
            for texts in iter_text_slices(batch["text"], _BATCH_BYTES):
                rows = (
                    (doc_id, *piece)
                    for ids, doc_id in zip(encoder.encode(texts), doc_ids)
                    for piece in _split_token_ids(
                        ids.as_py() + end_id_bytes, max_length
                    )
                )
                yield pa.record_batch(list(map(list, zip(*rows))), schema=arrow_schema)
                pa.default_memory_pool().release_unused()

    texts = docs.select(col("doc_id").cast("long"), valid_text_or_empty().alias("text"))
    return texts.mapInArrow(tokenize_batches, schema)


def _split_token_ids(ids: bytes, max_length: int) -> list[tuple]:
    max_bytes = ID_BYTES * max_length
    pieces = (ids[start : start + max_bytes] for start in range(0, len(ids), max_bytes))
    return [
        (i, i * max_length, len(piece) // ID_BYTES, piece)
        for i, piece in enumerate(pieces)
    ]


def _encode_with_dedup(
    encode: Callable[[str], bytes], values: pa.StringArray
) -> pa.BinaryArray:
    dict_array = values.dictionary_encode()
    return pa.array(
        map(encode, dict_array.dictionary.to_numpy(False)), pa.binary()
    ).take(dict_array.indices)


def _serialize_ids(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()
