"""Encode full texts as token ids using a pretrained tokenizer file."""

from __future__ import annotations

import os
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from meterlake.llm.batches import lengths_to_offsets

WORD_BPE = "word_bpe_49k.json"

_REMEMBERED_WORDS = 500_000
_WORDS_PER_CALL = 256
_TEXTS_PER_CALL = 64
_PROBE_TEXT = " It's  a\ttest,\r\n\x0b\x0cof 12 É words . "


class Encoder:
    """Encodes texts with a `tokenizers` file, without adding special tokens.

    The file is loaded on the driver and serialized with the tasks. Pass `wordwise` for a
    tokenizer that drops whitespace and never merges across it: each task then encodes every
    distinct word only once, which produces the same ids several times faster.
    """

    def __init__(self, path: str | Path, wordwise: bool = False) -> None:
        self._tokenizer = Tokenizer.from_file(str(path))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._wordwise = wordwise
        self._known: dict[str, bytes] = {}
        probe = pa.array([_PROBE_TEXT])
        if wordwise and self._by_word(probe) != self._by_text(probe):
            raise ValueError(
                f"{path} keeps white space, so it cannot encode word by word"
            )

    @staticmethod
    def word_bpe(folder: str | None = None) -> Encoder:
        """Load the lowercase BPE with end-of-word markers from `folder` (default: TOKENIZER_DIR)."""
        if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
            raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {WORD_BPE}")
        return Encoder(Path(folder) / WORD_BPE, wordwise=True)

    def word_ends(self) -> np.ndarray:
        """Return a mask of the ids that end a word. All do if there is no end-of-word suffix."""
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ""
        vocabulary = self._tokenizer.get_vocab()
        is_word_end = np.zeros(max(vocabulary.values()) + 1, bool)
        is_word_end[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        return is_word_end

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the uint32 token ids of each text. `texts` must not contain nulls."""
        return self._by_word(texts) if self._wordwise else self._by_text(texts)

    def _by_text(self, texts: pa.Array) -> pa.LargeListArray:
        encodings = chain.from_iterable(
            self._tokenizer.encode_batch_fast(
                texts[start : start + _TEXTS_PER_CALL].to_pylist(),
                add_special_tokens=False,
            )
            for start in range(0, len(texts), _TEXTS_PER_CALL)
        )
        ids = [np.array(encoding.ids, np.uint32) for encoding in encodings]
        return pa.array(ids, pa.large_list(pa.uint32()))

    def _by_word(self, texts: pa.Array) -> pa.LargeListArray:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        packed = pa.array(self._packed_ids(distinct_words), pa.large_binary())
        _, offsets, values = packed.take(words.indices).buffers()
        starts = np.frombuffer(offsets, np.int64)[word_lists.offsets.to_numpy()] // 4
        return pa.LargeListArray.from_arrays(
            starts, np.frombuffer(values, np.uint32, starts[-1])
        )

    def _packed_ids(self, words: np.ndarray) -> np.ndarray:
        """Return each distinct word's token ids packed as bytes, encoding only cache misses."""
        if len(self._known) > _REMEMBERED_WORDS:
            self._known.clear()
        packed = np.fromiter(map(self._known.get, words), object, len(words))
        cache_misses = np.flatnonzero(np.equal(packed, None))
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[start : start + _WORDS_PER_CALL]
            batch = words[indices].tolist()
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, np.uint32).tobytes()
            lengths = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            )
            encoded = [
                ids[begin:end]
                for begin, end in pairwise(lengths_to_offsets(4 * lengths).tolist())
            ]
            packed[indices] = np.fromiter(encoded, object, len(encoded))
            self._known.update(zip(batch, encoded))
        return packed
