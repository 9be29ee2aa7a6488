"""Fixed-length, language-agnostic style and vocabulary features computed over the full text."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa

from finstress.llm.ragged import get_bytes_and_offsets, lengths_to_segment_ids
from finstress.llm.words import hash_words

# Character classes for bytes. Two more classes follow these: non-ASCII bytes, then all remaining ASCII characters.
_CHAR_CLASSES = (
    ascii_lowercase,
    ascii_uppercase,
    digits,
    " \t",
    "\r\n",
    ".",
    ",;:",
    "!?",
    "'\"()-",
)
_N_CLASSES = len(_CHAR_CLASSES) + 2
_CLASS_OF_CHAR = {
    ord(char): class_id
    for class_id, chars in enumerate(_CHAR_CLASSES)
    for char in chars
}
_CLASS_OF_BYTE = np.array(
    [
        _CLASS_OF_CHAR.get(byte, len(_CHAR_CLASSES) + (byte < 128))
        for byte in range(256)
    ],
    np.uint8,
)
_N_WORD_LENGTH_BINS = 16
_NGRAM_SIZES = (1, 2, 4)

N_STYLE = _N_CLASSES**2 + _N_WORD_LENGTH_BINS + len(_NGRAM_SIZES) + 1
N_VOCABULARY = 256


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row per text with ``N_STYLE`` style features followed by ``N_VOCABULARY`` vocabulary features.

    Each feature is the square root of a relative frequency, so it lies in [0, 1]. The features cover character-class
    bigrams, word lengths, repeated n-grams, consecutive repeated words and a hashed bag of words. A text without
    words gets all zeros.
    """
    data, offsets = get_bytes_and_offsets(texts)
    n_bytes = np.diff(offsets)
    classes = _CLASS_OF_BYTE[data]
    prev_classes = np.roll(classes, 1)
    prev_classes[offsets[:-1][n_bytes > 0]] = _CLASS_OF_BYTE[ord("\n")]
    bigram_counts = _count_per_text(
        len(texts),
        lengths_to_segment_ids(n_bytes),
        prev_classes * _N_CLASSES + classes,
        _N_CLASSES**2,
    )

    words = hash_words(texts)
    n_words = np.diff(words.bounds)
    text_ids = lengths_to_segment_ids(n_words)
    is_consecutive_repeat = (words.hashes[1:] == words.hashes[:-1]) & (
        text_ids[1:] == text_ids[:-1]
    )
    word_counts = np.column_stack(
        (
            _count_per_text(
                len(texts),
                text_ids,
                np.minimum(words.byte_lengths, _N_WORD_LENGTH_BINS) - 1,
                _N_WORD_LENGTH_BINS,
            ),
            *(
                _count_repeated_ngrams(len(texts), text_ids, words.hashes, ngram_size)
                for ngram_size in _NGRAM_SIZES
            ),
            np.bincount(text_ids[1:][is_consecutive_repeat], minlength=len(texts)),
            _count_per_text(
                len(texts),
                text_ids,
                (words.hashes % N_VOCABULARY).astype(np.int64),
                N_VOCABULARY,
            ),
        )
    )
    frequencies = np.hstack(
        (
            bigram_counts / np.maximum(n_bytes, 1)[:, None],
            word_counts / np.maximum(n_words, 1)[:, None],
        )
    )
    return np.sqrt(frequencies * (n_words > 0)[:, None]).astype(np.float32)


def _count_per_text(
    n_texts: int, text_ids: np.ndarray, bin_ids: np.ndarray, n_bins: int
) -> np.ndarray:
    return np.bincount(text_ids * n_bins + bin_ids, minlength=n_texts * n_bins).reshape(
        n_texts, n_bins
    )


def _count_repeated_ngrams(
    n_texts: int, text_ids: np.ndarray, word_hashes: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Count the repeated word n-grams in each text, excluding first occurrences."""
    n_ngrams = max(len(word_hashes) - ngram_size + 1, 0)
    ngram_hashes = sum(
        word_hashes[shift : shift + n_ngrams] * np.uint64(2 * shift + 1)
        for shift in range(ngram_size)
    )
    is_within_text = text_ids[:n_ngrams] == text_ids[ngram_size - 1 :]
    keys = np.sort(
        (
            (text_ids[:n_ngrams] << 40)
            | (ngram_hashes >> np.uint64(24)).astype(np.int64)
        )[is_within_text]
    )
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 40, minlength=n_texts)
