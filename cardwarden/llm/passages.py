"""Inside a task: cut whole texts into passages and describe each by a vector of fixed length."""

import string

import numpy as np
import pyarrow as pa

from cardwarden.llm.training import compute_sqrt_frequencies
from cardwarden.llm.words import TokenizedTexts, enumerate_within_groups, mix64

PASSAGE_WORDS = 64

_MAX_WORD_LENGTH = 16
_WORD_BUCKETS = 128
_PHRASE_WORDS = 4

# Bytes that are counted together. Those not named, the other control characters, form one more class.
_BYTE_CLASSES = (
    *(
        [byte]
        for byte in (string.ascii_lowercase + string.punctuation + " \n").encode()
    ),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    range(0x80, 0xC0),
    range(0xC0, 0xE0),
    range(0xE0, 0x100),
)

_BYTE_TO_CLASS = np.zeros(256, np.uint8)
for _number, _members in enumerate(_BYTE_CLASSES, 1):
    _BYTE_TO_CLASS[list(_members)] = _number


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One row of features per passage, and the number of passages of each text.

    A text is cut evenly into passages of up to `PASSAGE_WORDS` words, and one without words is one empty
    passage. Features are the shares of byte classes, word lengths and hashed words, the length, and how
    much repeats: the word before, a word of the passage, a phrase of the text.
    """
    words = TokenizedTexts(texts)
    passages = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    text, place = enumerate_within_groups(passages)
    count = len(text)
    first_word = words.bounds[text] + place * words.counts[text] // passages[text]
    sizes = np.diff(first_word, append=len(words.starts))
    first_byte = words.byte_bounds[text]
    first_byte[place > 0] = words.starts[first_word[place > 0]]
    of_word = np.repeat(np.arange(count), sizes)
    of_byte = np.repeat(np.arange(count), np.diff(first_byte, append=len(words.data)))

    phrase_text, phrase_start = words.windows(_PHRASE_WORDS)
    repeated_words = (
        1
        + np.flatnonzero(
            (words.hashes[1:] == words.hashes[:-1]) & (of_word[1:] == of_word[:-1])
        ),
        _find_duplicate_positions(words.hashes, of_word),
        phrase_start[
            _find_duplicate_positions(
                words.run_hashes(phrase_start, _PHRASE_WORDS), phrase_text
            )
        ],
    )
    repetition = [
        np.bincount(of_word[chosen], minlength=count) / np.maximum(sizes, 1)
        for chosen in repeated_words
    ]
    features = (
        compute_sqrt_frequencies(
            of_byte, _BYTE_TO_CLASS[words.data], (count, len(_BYTE_CLASSES) + 1)
        ),
        compute_sqrt_frequencies(
            of_word,
            np.minimum(words.ends - words.starts, _MAX_WORD_LENGTH) - 1,
            (count, _MAX_WORD_LENGTH),
        ),
        compute_sqrt_frequencies(
            of_word,
            words.hashes.view(np.int64) & (_WORD_BUCKETS - 1),
            (count, _WORD_BUCKETS),
        ),
        np.column_stack([*repetition, sizes / PASSAGE_WORDS]),
    )
    return np.concatenate(features, axis=1, dtype=np.float32), passages


def _find_duplicate_positions(hashes: np.ndarray, group: np.ndarray) -> np.ndarray:
    """The positions of the hashes that stand more than once in their group."""
    keys = hashes ^ mix64(group.astype(np.uint64))
    order = np.argsort(keys)
    equals_next = np.zeros(len(keys) + 1, bool)
    equals_next[1:-1] = np.diff(keys[order]) == 0
    return order[equals_next[1:] | equals_next[:-1]]
