"""Token ids of whole texts, equal to those of a ``tokenizers`` file without added special tokens.

Byte-level BPE never merges across words, so for such a vocabulary each distinct word of a batch is encoded once.
Words in Latin script are merged by ``tiktoken`` from the same vocabulary, which is several times faster.
"""

import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from tokenizers import Tokenizer

from blendrank.llm.arrays import to_binary_array, bounded_batches, bytes_and_offsets

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# The pattern by which byte-level BPE cuts a text before it merges.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Beyond these code points, two regex libraries may disagree on what a letter is.
_NOT_LATIN = r"[^\x{0}-\x{24F}]"

# Stands between the words of a batch. It is not Latin, so no word that it separates can hold it.
_SEPARATOR = "\uffff"

_BATCH_BYTES = 16 << 20


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's definition. ``ranks`` maps token bytes to ids if words can be encoded one by one, else is None."""

    definition: str
    size: int
    added_tokens: tuple[str, ...]
    ranks: dict[bytes, int] | None

    @classmethod
    def from_file(cls, path: str | None = None) -> Self:
        """Read a local ``tokenizers`` file; by default the byte-level one in the folder ``TOKENIZER_DIR``."""
        definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ).read_text(encoding="utf-8")
        settings = json.loads(definition)
        added = tuple(token["content"] for token in settings["added_tokens"])
        ranks = (
            _byte_ranks(settings["model"]["vocab"], added)
            if _is_plain_byte_level(settings)
            else None
        )
        return cls(
            definition, Tokenizer.from_str(definition).get_vocab_size(), added, ranks
        )

    @property
    def dtype(self) -> np.dtype:
        """The narrowest little-endian type that holds every id."""
        return np.dtype("<u2" if self.size <= 1 << 16 else "<u4")


def _is_plain_byte_level(settings: dict) -> bool:
    """Whether texts are cut by the usual pattern alone, and the ids follow the order of the merges."""
    model = settings["model"]
    cutter = settings["pre_tokenizer"] or {}
    extras = [settings[name] for name in ("normalizer", "truncation", "padding")]
    extras += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    for token in settings["added_tokens"]:
        extras += [
            token["lstrip"],
            token["rstrip"],
            token["single_word"],
            re.search(r"[\s.,]", token["content"]),
        ]
    if model.get("type") != "BPE" or cutter.get("type") != "ByteLevel" or any(extras):
        return False
    merged = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return (
        cutter.get("use_regex", True)
        and not cutter["add_prefix_space"]
        and bool((np.diff(merged) > 0).all())
    )


def _byte_ranks(vocabulary: dict[str, int], added: tuple[str, ...]) -> dict[bytes, int]:
    """Undo the byte-level alphabet, in which printable bytes stand for themselves and the others follow from 256."""
    hidden = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    alphabet = dict(enumerate(hidden, start=256))
    ordinary = (token for token in vocabulary if token not in added)
    return {
        token.translate(alphabet).encode("latin-1"): vocabulary[token]
        for token in ordinary
    }


class Encoder:
    """Encodes the batches of one task."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._tokenizer = self._merger = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of non-null texts, end to end, and the n + 1 places at which the texts start or end."""
        data, text_bounds = bytes_and_offsets(texts)
        if self._vocabulary.ranks is None:
            bounds = np.arange(len(texts) + 1)
            encoded = self._encode_any(texts)
        else:
            cuts = _word_bounds(data, text_bounds)
            words = to_binary_array(data, cuts).view(pa.string()).dictionary_encode()
            bounds = np.searchsorted(cuts, text_bounds)
            encoded = self._encode_words(words.dictionary).take(words.indices)
        ids, offsets = bytes_and_offsets(encoded)
        dtype = self._vocabulary.dtype
        return ids.view(dtype), offsets[bounds] // dtype.itemsize

    def _encode_words(self, words: pa.Array) -> pa.Array:
        unusual = "|".join([_NOT_LATIN, *map(re.escape, self._vocabulary.added_tokens)])
        is_unusual = pc.match_substring_regex(words, unusual)
        encoded = self._encode_latin(pc.if_else(is_unusual, "", words))
        return pc.replace_with_mask(
            encoded, is_unusual, self._encode_any(words.filter(is_unusual))
        )

    def _encode_latin(self, words: pa.Array) -> pa.Array:
        vocabulary = self._vocabulary
        self._merger = self._merger or tiktoken.Encoding(
            "words",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=vocabulary.ranks,
            special_tokens={_SEPARATOR: vocabulary.size},
        )
        joined, _ = bytes_and_offsets(
            pc.binary_join_element_wise(words, "", _SEPARATOR)
        )
        ids = self._merger.encode_to_numpy(
            _SEPARATOR + joined.tobytes().decode(), allowed_special="all"
        )
        separators = np.flatnonzero(ids == vocabulary.size)
        return to_binary_array(
            np.delete(ids, separators).astype(vocabulary.dtype),
            separators - np.arange(len(separators)),
        )

    def _encode_any(self, texts: pa.Array) -> pa.Array:
        if len(texts) and not self._tokenizer:
            self._tokenizer = Tokenizer.from_str(self._vocabulary.definition)
        encodings = (
            self._tokenizer.encode(text.as_py(), add_special_tokens=False)
            for text in texts
        )
        return pa.array(
            [
                np.array(each.ids, self._vocabulary.dtype).tobytes()
                for each in encodings
            ],
            pa.binary(),
        )


def _word_bounds(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Where the pattern is sure to cut: at the start of white space, and between a letter and a stop or comma."""
    cuts = np.zeros(len(data) + 1, bool)
    before, after = data[:-1], data[1:]
    cuts[1:-1] = (before > ord(" ")) & ((after == ord(" ")) | (after == ord("\n")))
    # White space beyond ASCII has two bytes from C2 or three from E1 to E3.
    cuts[2:] &= before != 0xC2
    cuts[3:] &= data[:-2] - np.uint8(0xE1) > 2
    cuts[1:-1] |= ((before | 0x20) - np.uint8(ord("a")) < 26) & (
        (after == ord(".")) | (after == ord(","))
    )
    cuts[text_bounds] = True
    return np.flatnonzero(cuts)


EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def map_token_ids(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    to_rows: Callable[[Iterator[EncodedBatch]], Iterator[pa.RecordBatch]],
    columns: str,
) -> DataFrame:
    """Encode the documents of each task in their order, with ``end_id`` after every one.

    ``to_rows`` gets batches of (doc ids, token ids, the n + 1 bounds of the documents) and yields ``doc_id`` followed
    by ``columns``. Only the vocabulary is broadcast, so executors need no copy of its file.
    """
    if not 0 <= end_id < vocabulary.size:
        raise ValueError(f"{end_id} is no id of the vocabulary")
    shipped = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[EncodedBatch]:
        encoder = Encoder(Vocabulary(**shipped.value))
        for batch in bounded_batches(batches, "text", _BATCH_BYTES):
            ids, bounds = encoder.encode(batch["text"])
            yield batch["doc_id"], np.insert(
                ids, bounds[1:], end_id
            ), bounds + np.arange(len(bounds))

    texts = docs.select(
        "doc_id", make_valid_utf8(coalesce("text", lit(""))).alias("text")
    )
    schema = f"doc_id {dict(texts.dtypes)['doc_id']}, {columns}"
    return texts.mapInArrow(lambda batches: to_rows(encoded(batches)), schema)
