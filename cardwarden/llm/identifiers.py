"""Executor-side helpers that find personal data in known formats, candidate identifiers and their contexts."""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple


class Span(NamedTuple):
    """A range of code point offsets in a text. `end` is exclusive."""

    kind: str | None
    start: int
    end: int


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_ipv4_address(value: str) -> bool:
    return all(
        len(octet) <= 3 and int(octet or 0) <= 255
        for octet in (octet.lstrip("0") for octet in value.split("."))
    )


def _is_card_number(value: str) -> bool:
    digits = _extract_digits(value)
    if not 12 <= len(digits) <= 19:
        return False
    return (
        sum(map(int, digits[::-2]))
        + sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    ) % 10 == 0


# Regex and validator for each kind. The first two patterns avoid rescanning long runs of letters or digits.
# To do so, the email pattern also consumes runs that are not addresses, which its validator then rejects.
_IDENTIFIER_PATTERNS = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
        lambda value: "@" in value,
    ),
    "ip": (
        re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}"),
        _is_ipv4_address,
    ),
    "card": (re.compile(r"[0-9](?:[\x20-]?[0-9])++"), _is_card_number),
    "phone": (
        re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
        lambda value: 9 <= len(_extract_digits(value)) <= 15,
    ),
}

BASE_KINDS = tuple(_IDENTIFIER_PATTERNS)

# Every identifier in a known format contains one of these markers; ordinary words do not.
MARKER_PATTERN = r"[0-9@_]|[\[(]at[\])]"

_MIN_CANDIDATE, _MAX_CANDIDATE = 5, 64
_TOKEN_CHAR = r"""[^\s,;:="'<>|]"""
_TOKEN_HEAD = re.compile(f"{_TOKEN_CHAR}*")
_TOKEN_TAIL = re.compile(
    rf"(?:{MARKER_PATTERN})(?:{_TOKEN_CHAR}|(?<=[0-9)])\x20(?=\(?[0-9]))*+"
)
_TOKEN_CORE = re.compile(r"(?:[@+]|\((?=[0-9]+\)))?[^\W_](?:.*[^\W_])?")

# Matches a token of any format and length, excluding surrounding punctuation.
TOKEN = re.compile(rf"[@+]?[^\W_](?:{_TOKEN_CHAR}*[^\W_])?")

CONTEXT_CHARACTERS = 80
_WHITESPACE = re.compile(r"\s+", re.ASCII)
_LABEL = re.compile(r"[^\W\d]+[:=]")


def find_known_identifiers(text: str) -> list[Span]:
    """Find email addresses, IPv4 addresses, card numbers that pass the Luhn check and international phone numbers.

    Matches of each kind are leftmost and non-overlapping. A match that fails validation is not retried
    with a shorter substring. Spans are ordered by start offset, then kind.
    """
    spans = [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _IDENTIFIER_PATTERNS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span.start)


def find_candidate_identifiers(
    text: str, known_spans: Iterable[Span]
) -> Iterator[Span]:
    """Yield tokens outside `known_spans` that might identify a person. Adjacent digit groups form one token."""
    text = replace_spans(text, known_spans, lambda span: "|" * (span.end - span.start))
    for tail in _TOKEN_TAIL.finditer(text):
        head = _TOKEN_HEAD.match(
            text[max(tail.start() - _MAX_CANDIDATE, 0) : tail.start()][::-1]
        )
        core = _TOKEN_CORE.search(text, tail.start() - head.end(), tail.end())
        if (
            core
            and _MIN_CANDIDATE <= len(core[0]) <= _MAX_CANDIDATE
            and re.search(MARKER_PATTERN, core[0])
        ):
            yield Span(None, *core.span())


def find_plain_tokens(
    text: str, word_offsets: Iterable[tuple[int, int]], has_marker: bool = True
) -> Iterator[Span]:
    """Return the tokens outside known and candidate identifiers. These can only be detected as names from context.

    `word_offsets` holds the start and end of each word to scan. A text with no `MARKER_PATTERN` match has
    no known or candidate identifiers, so `has_marker=False` skips the search for them.
    """
    masked = text
    if has_marker:
        known_spans = find_known_identifiers(text)
        masked = replace_spans(
            text,
            [*known_spans, *find_candidate_identifiers(text, known_spans)],
            lambda span: "|" * (span.end - span.start),
        )
    tokens = (
        token
        for start, end in word_offsets
        for token in TOKEN.finditer(text, start, end)
    )
    return (
        Span(None, *token.span())
        for token in tokens
        if masked.startswith(token[0], token.start())
    )


def extract_contexts(text: str, span: Span) -> list[tuple[str, str]]:
    """Return (side, phrase) pairs for the unigram and bigram `before` a span and the bigram `after` it.

    Text attached directly to the span does not count as a word, except for a label such as "tel:".
    """
    *words_before, attached_prefix = _WHITESPACE.split(
        text[max(span.start - CONTEXT_CHARACTERS, 0) : span.start]
    )
    words_before = [word for word in words_before if word] + _LABEL.findall(
        attached_prefix
    )[-1:]
    words_after = [
        word
        for word in _WHITESPACE.split(text[span.end : span.end + CONTEXT_CHARACTERS])[
            1:
        ]
        if word
    ]
    phrases = [
        ("before", " ".join(words_before[-n_words:]))
        for n_words in (1, 2)
        if len(words_before) >= n_words
    ]
    return phrases + [("after", " ".join(words_after[:2]))] * (len(words_after) >= 2)


def replace_spans(text: str, spans: Iterable[Span], replacement) -> str:
    """Replace each span with `replacement(span)`. Overlapping spans are merged and keep the first span's kind."""
    merged: list[Span] = []
    for span in sorted(spans, key=lambda span: span.start):
        if merged and span.start < merged[-1].end:
            merged[-1] = merged[-1]._replace(end=max(merged[-1].end, span.end))
        else:
            merged.append(span)
    segments, offset = [], 0
    for span in merged:
        segments += [text[offset : span.start], replacement(span)]
        offset = span.end
    return "".join([*segments, text[offset:]])
