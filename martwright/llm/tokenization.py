"""Tokenization of documents into chunks of token ids that each fit in a training sequence."""

from __future__ import annotations

import copy
import os
import re
import struct
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martwright.llm.kernels.arrays import lengths_to_offsets
from martwright.llm.runtime import batch_by_size, map_rows
from martwright.storage.files import Folder

TOKEN_TYPE = np.dtype("<u4")

_CHARACTERS_PER_BATCH = 3 << 20
# About 100 MB per task.
_WORD_CACHE_SIZE = 650_000
_PROBE_TEXT = " It's 12 o'clock,\tAnn.\r\n\nCafés  open\x0bsoon! "

# A plain word is a sequence of Latin-1 letters, optionally followed by these punctuation marks.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = '.,:;!?")*#$%&'
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{_PUNCTUATION}]*)")


def tokenize_documents(
    documents: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    max_tokens: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize ``text``, append ``eos_token_id``, and split into chunks of up to ``max_tokens``.

    ``tokenizer_path`` points to a ``tokenizers`` JSON file: a local path, or a URI that Spark can
    read. It need not exist on the executors. ``by_word`` enables a per-task cache of each word's
    token ids. Use it only with tokenizers that discard whitespace and encode each word
    independently.

    The result has one row per chunk: ``doc_id``, ``piece`` (zero-based chunk index), ``start``
    (token offset in the document), ``length`` and ``token_ids`` (little-endian unsigned 32-bit
    integers). Null or empty text produces one chunk containing only ``eos_token_id``. Rows with a
    null or duplicate ``doc_id`` are encoded normally. Other columns are ignored, and empty input
    returns an empty result.
    """
    spark = documents.sparkSession
    if ":/" not in tokenizer_path:
        tokenizer_path = f"file:{os.path.abspath(tokenizer_path)}"
    folder, _, file_name = tokenizer_path.rpartition("/")
    definition = Folder(spark, folder).read_text(file_name)
    if by_word:
        _validate_word_level_encoding(_get_encoder(definition))
    broadcast_definition = spark.sparkContext.broadcast(definition)
    eos_bytes = _pack_token_ids([eos_token_id])
    token_size = TOKEN_TYPE.itemsize

    def tokenize_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoder = _get_encoder(broadcast_definition.value).with_own_memory()
        encode = encoder.encode_by_word if by_word else encoder.encode
        for batch in batch_by_size(
            rows, lambda row: len(row[1]), _CHARACTERS_PER_BATCH
        ):
            doc_ids, texts = zip(*batch)
            for doc_id, tokens in zip(doc_ids, encode(texts)):
                tokens += eos_bytes
                for chunk_index, start in enumerate(
                    range(0, len(tokens) // token_size, max_tokens)
                ):
                    chunk = tokens[
                        start * token_size : (start + max_tokens) * token_size
                    ]
                    yield doc_id, chunk_index, start, len(chunk) // token_size, chunk

    texts = documents.select(
        "doc_id", F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")
    )
    schema = f"doc_id {texts.dtypes[0][1]}, piece int, start long, length long, token_ids binary"
    return map_rows(texts, tokenize_partition, schema)


class _Encoder:
    """Encodes texts as packed token ids, without special tokens, truncation or padding."""

    def __init__(self, definition: str) -> None:
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._known: dict[str, bytes] = {}
        self._spelling = self._letter_spelling()

    def with_own_memory(self) -> _Encoder:
        """Return a shallow copy with its own word cache, which is released along with the copy."""
        encoder = copy.copy(self)
        encoder._known = {}
        return encoder

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Encode each text with the full tokenizer pipeline."""
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        return [_pack_token_ids(encode([text])[0].ids) for text in texts]

    def encode_by_word(self, texts: Sequence[str]) -> list[bytes]:
        """Encode each text by concatenating the token ids of its words."""
        word_lists = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        words = word_lists.flatten().dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        get_cached = self._known.get
        ids = pa.array(
            [get_cached(word) or self._learn(word) for word in distinct_words],
            pa.binary(),
        )

        ordered_ids = ids.take(words.indices)
        word_offsets = lengths_to_offsets(pc.binary_length(ordered_ids).to_numpy())
        return _split_at_offsets(
            ordered_ids.buffers()[2].to_pybytes(),
            word_offsets[word_lists.offsets.to_numpy()],
        )

    def _learn(self, word: str) -> bytes:
        """Encode a word and cache it if there is room. No eviction: frequent words appear early."""
        if self._spelling and (match := _PLAIN_WORD.fullmatch(word)):
            letters, punctuation = match.groups()
            ids = self._model_ids(letters.translate(self._spelling))
            if punctuation:
                ids += self._known.get(punctuation) or self._learn(punctuation)
        else:
            (ids,) = self.encode([word])
        if len(self._known) < _WORD_CACHE_SIZE:
            self._known[word] = ids
        return ids

    def _model_ids(self, normalized_word: str) -> bytes:
        return _pack_token_ids(
            [token.id for token in self._model.tokenize(normalized_word)]
        )

    def _letter_spelling(self) -> dict[int, str] | None:
        """Build the letter translation table for the plain-word fast path, or None if it is unsafe.

        Normalization and pre-tokenization take three quarters of a word's encoding time. They are
        skipped only if probing all letters and punctuation shows that they just map individual
        letters and split off the punctuation.
        """
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        if (
            not normalizer
            or not pre_tokenizer
            or any(set(token) <= set(_LETTERS + _PUNCTUATION) for token in added_tokens)
        ):
            return None
        translation = {
            ord(letter): "".join(
                dict(pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(letter)))
            )
            for letter in _LETTERS
        }
        probes = list(
            product(
                [_LETTERS, _LETTERS[::-1], *_LETTERS], ["", _PUNCTUATION, *_PUNCTUATION]
            )
        )
        fast_path_ids = [
            self._model_ids(word.translate(translation)) + self.encode([suffix])[0]
            for word, suffix in probes
        ]
        return (
            translation
            if fast_path_ids == self.encode([word + suffix for word, suffix in probes])
            else None
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    """Return a cached encoder, so each worker loads and probes the tokenizer once for all tasks."""
    return _Encoder(definition)


def _validate_word_level_encoding(encoder: _Encoder) -> None:
    if encoder.encode([_PROBE_TEXT]) != encoder.encode_by_word([_PROBE_TEXT]):
        raise ValueError(
            "This tokenizer's ids depend on white space, so it cannot encode by word"
        )


def _pack_token_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _split_at_offsets(content: bytes, offsets: np.ndarray) -> list[bytes]:
    boundaries = offsets.tolist()
    return [content[start:end] for start, end in zip(boundaries, boundaries[1:])]
