"""Vectorized tokenization of text batches into flat arrays, with token and n-gram hashing."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Odd bases for the polynomial hash. Using both gives two independent hashes of the same n-gram.
HASH_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)

# Tokens up to this many bytes use vectorized hashing, eight bytes at a time.
_SHORT_WORD_BYTES = 64

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class TokenizedTexts:
    """A batch of texts tokenized on ASCII whitespace. A null text has no tokens.

    Token i is `data[starts[i]:ends[i]]`. Text t spans the tokens `bounds[t]:bounds[t + 1]` and the bytes
    `byte_bounds[t]:byte_bounds[t + 1]`, the last of which is an appended space.
    """

    def __init__(self, texts: pa.Array):
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        self.byte_bounds = group_offsets(pc.binary_length(terminated).to_numpy())
        self.data = np.frombuffer(
            terminated.buffers()[2] or b"", np.uint8, self.byte_bounds[-1]
        )
        is_whitespace = (self.data == 32) | (self.data - 9 <= 4)
        transitions = np.flatnonzero(np.diff(is_whitespace, prepend=True))
        self.starts = transitions[0::2]
        self.ends = transitions[1::2]
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each token."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts

        def read_chunk(indices: np.ndarray | slice, offset: int) -> np.ndarray:
            return (
                uint64_view[self.starts[indices] + offset]
                & _LOW_BYTE_MASKS[np.minimum(lengths[indices] - offset, 8)]
            )

        hashes = mix64(
            lengths.astype(np.uint64) * np.uint64(HASH_BASES[0])
            ^ read_chunk(slice(None), 0)
        )
        pending = np.flatnonzero((lengths > 8) & (lengths <= _SHORT_WORD_BYTES))
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            hashes[pending] = mix64(hashes[pending] ^ read_chunk(pending, offset))
            pending = pending[lengths[pending] > offset + 8]
        for index in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first token index of every n-gram of `width` tokens within a text."""
        text_indices, positions = enumerate_within_groups(
            np.maximum(self.counts - width + 1, 0)
        )
        return text_indices, self.bounds[text_indices] + positions

    def run_hashes(
        self, offsets: np.ndarray, widths: np.ndarray | int, base: int = HASH_BASES[0]
    ) -> np.ndarray:
        """Return the Rabin-Karp hash, modulo 2^64, of the n-gram starting at each token offset.

        The rolling update is unrolled into prefix sums: an n-gram's hash is the difference of two of them,
        multiplied by an inverse power of the base. The cost is therefore independent of the n-gram's width.
        """
        num_tokens = len(self.starts)
        prefix_sums = np.zeros(num_tokens + 1, np.uint64)
        np.cumsum(self.hashes * _powers(base, num_tokens), out=prefix_sums[1:])
        return (prefix_sums[offsets + widths] - prefix_sums[offsets]) * _powers(
            pow(base, -1, 2**64), num_tokens + 1
        )[offsets]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a permutation of 64-bit values with full avalanche."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def group_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive groups of the given sizes, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def enumerate_within_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position in its group, given consecutive group sizes."""
    group_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        group_indices,
        np.arange(len(group_indices)) - group_offsets(sizes)[group_indices],
    )


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, plus the final end offset."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
