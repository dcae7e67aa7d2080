"""Tokenize documents and split the token ids into chunks."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from careledger.llm import corpus
from careledger.llm.batches import (
    limit_arrow_batch_size,
    release_memory,
    slice_batches,
    expand_run_lengths,
)
from careledger.operators.skew import repartition_to_cores

_IDS = pa.list_(pa.uint32())
_MAX_CACHED_WORDS = 1_000_000
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = r'!"#$%&()*+,./:;?'
# This text exercises every assumption that the fast paths make about a tokenizer.
_PROBE_TEXT = " The cat,\n sat.\t\r\nOn  1 2\x0bmats\x0c! " + " ".join(
    f"{letter} A{letter}b{letter}{mark}{mark}"
    for letter, mark in zip(_LETTERS, _PUNCTUATION * 8)
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Tokenizer wrapper that caches token ids per word when that does not change the output.

    Caching is safe for tokenizers that discard whitespace and case and split letters from
    punctuation. Other tokenizers fail the probe check and fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], _IDS)
        self.by_word = False
        if tokenizer.normalizer is not None and tokenizer.pre_tokenizer is not None:
            self._spelling = {
                ord(letter): self._as_the_model_sees(letter) for letter in _LETTERS
            }
            probe_ids = _encode_by_word(pa.array([_PROBE_TEXT]), self._simplified)
            self.by_word = probe_ids.to_pylist() == [self._ids(_PROBE_TEXT)]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if self.by_word:
            return _encode_by_word(texts.cast(pa.string()), self._simplified)
        return pa.array(map(self._ids, texts.to_pylist()), _IDS)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _as_the_model_sees(self, letter: str) -> str:
        normalised = self._tokenizer.normalizer.normalize_str(letter)
        pre_tokens = self._tokenizer.pre_tokenizer.pre_tokenize_str(normalised)
        return "".join(pre_token for pre_token, _ in pre_tokens)

    def _simplified(self, words: pa.Array) -> pa.ListArray:
        """Encode "Word," as "word" and ",", reducing the number of distinct words by a third."""
        word_pattern = f"^([{_LETTERS}]+)([{_PUNCTUATION}]*)$"
        normalised = pc.ascii_lower(
            pc.replace_substring_regex(words, f"[{_PUNCTUATION}]+$", r" \0")
        )
        simplified = pc.if_else(
            pc.match_substring_regex(words, word_pattern), normalised, words
        )
        return _encode_by_word(simplified, self._remembered)

    def _remembered(self, words: pa.Array) -> pa.ListArray:
        if len(self._words) > _MAX_CACHED_WORDS:
            self._words, self._word_ids = self._words[:0], self._word_ids[:0]
        # Build the hash table on the few input words and probe it with the much larger cache.
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_new(uncached_words)]
        )
        return self._word_ids.take(cache_indices)

    def _encode_new(self, words: pa.Array) -> pa.ListArray:
        """Encode uncached words. Alphabetic words need no splitting, so call the model directly."""
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        alpha_mask = pc.match_substring_regex(words, f"^[{_LETTERS}]+$")
        for word, is_alpha in zip(
            *(a.to_numpy(zero_copy_only=False) for a in (words, alpha_mask))
        ):
            if is_alpha:
                ids += [token.id for token in tokenize(word.translate(self._spelling))]
            else:
                ids += self._ids(word)
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(offsets, pa.array(ids, pa.uint32()))


def _encode_by_word(
    texts: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Return each text's token ids, calling ``encode`` once on the distinct words of all texts."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    ids = encode(words.dictionary).take(words.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(word_lists.offsets), ids.values)


def token_pieces(
    docs: DataFrame, tokenizer_path: str, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into chunks of up to ``max_length`` ids.

    Output columns are ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian
    uint32). Null or empty text yields one chunk containing only ``end_id``. See ``corpus`` for
    other edge cases. The tokenizer file only needs to exist on the driver.
    """
    sc = docs.sparkSession.sparkContext
    tokenizer_broadcast = sc.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_broadcast.value)
        for batch in slice_batches(batches):
            encoded = encoder.encode(batch["text"])
            release_memory()
            ids = encoded.values.to_numpy()
            offsets = encoded.offsets.to_numpy()
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
            token_counts = np.diff(offsets) + 1
            doc_indices, chunk_indices = expand_run_lengths(
                -(-token_counts // max_length)
            )
            lengths = np.minimum(
                token_counts[doc_indices] - chunk_indices * max_length, max_length
            )
            chunks = np.split(ids, np.cumsum(lengths)[:-1])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * max_length,
                    "length": lengths,
                    "ids": pa.array([chunk.tobytes() for chunk in chunks], pa.binary()),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return limit_arrow_batch_size(
        repartition_to_cores(corpus.select_texts(docs))
    ).mapInArrow(tokenize_and_chunk, schema)
