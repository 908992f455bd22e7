"""Encode full texts as token ids using a Hugging Face `tokenizers` file."""

import json
import os
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from tokenizers import Tokenizer

from cardwarden.llm.tasks import chunked_text_udf
from cardwarden.llm.words import TokenizedTexts

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Regex that a byte-level tokenizer uses to split text before applying BPE merges.
_PRETOKENIZE_PATTERN = (
    r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# tiktoken's runtime and stack usage grow too quickly on longer words or whitespace runs.
_MAX_RUN_LENGTH = 1000


class Vocabulary:
    """A tokenizer that can be serialised to executors. `path` defaults to `DEFAULT_TOKENIZER_FILE` in `$TOKENIZER_DIR`.

    Token ids match those from `tokenizers` with no special tokens added. Plain byte-level BPE models run
    the same merges through `tiktoken`, which is five times faster. Texts containing a special token or
    an overly long word or whitespace run fall back to `tokenizers`.
    """

    def __init__(self, path: str | None = None):
        self._definition = Path(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        ).read_text("utf-8")
        config = json.loads(self._definition)
        self._special = [token["content"] for token in config["added_tokens"]]
        self._ranks = _extract_merge_ranks(config, self._special)

    def count(self, text: Column | str) -> Column:
        """Return the number of tokens in each text, or 0 for a null text."""
        return chunked_text_udf(
            lambda texts: pa.array(map(len, self.encode(texts)), pa.int64()), "bigint"
        )(text)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text, or an empty array for a null text. Runs on executors."""
        for text, has_long_run in zip(
            texts.fill_null("").to_pylist(), _has_long_run(texts)
        ):
            if (
                self._ranks is None
                or has_long_run
                or any(token in text for token in self._special)
            ):
                yield np.array(
                    self._general.encode(text, add_special_tokens=False).ids, np.uint32
                )
            else:
                yield self._fast.encode_to_numpy(text, disallowed_special=())

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "vocabulary",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )


def _extract_merge_ranks(
    config: dict, special_tokens: list[str]
) -> dict[bytes, int] | None:
    """Map token bytes to ids. Return None unless the model is a plain byte-level BPE with ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = {
        "type": "ByteLevel",
        "use_regex": True,
        "add_prefix_space": False,
    }.items() <= pre_tokenizer.items()
    if (
        config["normalizer"]
        or not is_byte_level
        or model.get("type") != "BPE"
        or model.get("dropout")
    ):
        return None
    merge_ids = [
        model["vocab"].get("".join(merge).replace(" ", ""), -1)
        for merge in model["merges"]
    ]
    if any(previous_id >= next_id for previous_id, next_id in pairwise(merge_ids)):
        return None
    # Byte-level vocabularies encode printable bytes as themselves and the rest as code points starting at U+0100.
    unprintable_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(unprintable_bytes, 256))
    tokens = (
        (token, rank)
        for token, rank in model["vocab"].items()
        if token not in special_tokens
    )
    return {
        token.translate(byte_decoder).encode("latin-1"): rank for token, rank in tokens
    }


def _has_long_run(texts: pa.Array) -> np.ndarray:
    words = TokenizedTexts(texts)
    run_bounds = np.sort(np.concatenate([words.starts, words.ends, words.byte_bounds]))
    has_long_run = np.zeros(len(texts), bool)
    has_long_run[
        np.searchsorted(
            words.byte_bounds,
            run_bounds[:-1][np.diff(run_bounds) > _MAX_RUN_LENGTH],
            "right",
        )
        - 1
    ] = True
    return has_long_run
