"""Detect personal data by bootstrapping (Riloff and Jones, 1999; Agichtein and Gravano, 2000), and redact it.

Identifiers with a known format are the *seeds*. Their context words are *patterns*, and tokens adjacent
to a pattern are its *instances*. If most of a pattern's instances are personal data, its other instances
are accepted too, and these in turn provide support for further patterns.

Tokens that look like identifiers are instances from the start. Any other (*plain*) token, such as a name,
is evaluated once it occurs next to a trusted pattern, and counts as an instance if it is accepted.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, expr, lit

from cardwarden.functions.sql import literal, aliased_columns
from cardwarden.llm.corpus import DOCUMENT_KEY_EXPR, attach_findings
from cardwarden.llm.identifiers import (
    BASE_KINDS,
    CONTEXT_CHARACTERS,
    MARKER_PATTERN,
    TOKEN,
    Span,
    extract_contexts,
    find_known_identifiers,
    find_plain_tokens,
    replace_spans,
    find_candidate_identifiers,
)
from cardwarden.llm.sieve import (
    build_bloom_filter,
    might_contain,
    collect_bloom_filter,
    unique_column_name,
)
from cardwarden.llm.steps import stored
from cardwarden.llm.tasks import chunked_text_udf, iter_text_chunks
from cardwarden.llm.words import TokenizedTexts, group_offsets, run_offsets
from cardwarden.operators.lookup import lookup_join
from cardwarden.scratch import spill

_MENTION_SCHEMA = (
    "document struct<doc_id:bigint,text_hash:bigint>, kind string, start int, end int, instance bigint, "
    "patterns array<struct<side:string,phrase:string>>"
)

# (row index, text, span) for each match in a chunk of texts.
_SpanMatches = Iterator[tuple[int, str, Span]]

# Sizes of two per-task hash tables. Collisions affect performance only, not correctness.
_WORD_CACHE_SIZE = 1 << 20
_DEGREE_BUCKETS = 65_521


@dataclass(frozen=True)
class BootstrapSettings:
    """Thresholds for trusting a pattern and accepting an instance.

    - `min_support`: minimum number of distinct accepted instances for a pattern.
    - `min_fill`: minimum fraction of a pattern's occurrences in the corpus that are adjacent to an instance.
      This excludes common words such as "the", which often precedes a phone number.
    - `min_confidence`: minimum mean score of a pattern's instances, smoothed with one extra unknown instance.
    - `min_specificity`: minimum fraction of an instance's patterns that are trusted. A value that occurs
      in many unrelated contexts, such as a date, is not identifying.
    - `rounds`: maximum number of propagation steps from the seeds. Scores decay with each step.
    """

    min_support: int = 3
    min_fill: float = 0.25
    min_confidence: float = 0.5
    min_specificity: float = 0.1
    rounds: int = 4


def find_personal_data(
    docs: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Add a `spans` column with the `kind`, `start`, `end` and `score` of each match, sorted by start, then kind.

    Offsets are in code points, end-exclusive. Seeds have kind email, ip, card or phone and a score
    of 1. Every occurrence of a discovered identifier is reported with the dominant kind of the patterns
    that found it, for example `likely_phone`.

    Each input row is returned once, and null text has no spans. Rows with a duplicate or null id are
    evaluated on their own text. Duplicate texts add no support to a pattern.
    """
    return attach_findings(docs, _find_spans_by_document(docs, settings)).withColumn(
        "spans", expr("coalesce(spans, array())")
    )


def redact_personal_data(
    docs: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Replace each personal data span with a tag such as "[EMAIL]". Rows with no spans are unchanged."""
    spans_col = unique_column_name(docs, "spans")
    docs_with_spans = attach_findings(
        docs,
        _find_spans_by_document(docs, settings).withColumnRenamed("spans", spans_col),
    )
    redacted = chunked_text_udf(_redact, "string")(
        expr(f"IF({spans_col} IS NULL, NULL, text)"), spans_col
    )
    return docs_with_spans.withColumn("text", coalesce(redacted, "text")).drop(
        spans_col
    )


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return every seed and candidate identifier with its `patterns`. Candidates have a null `kind`."""
    return _search_documents(docs, _find_marked_tokens)


@stored
def discover_identifiers(
    mentions: DataFrame,
    docs: DataFrame,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Return each `instance` bootstrapped from the seeds, with its `kind`, `score`, `round` and best `pattern`."""
    graph = _build_pattern_graph(mentions)
    edges = _get_selective_edges(graph, docs, settings)
    seeds = (
        mentions.filter("kind IS NOT NULL")
        .groupBy("instance")
        .agg(*aliased_columns(kind="min(kind)"))
    )
    null_pattern_expr = "CAST(NULL AS struct<side:string,phrase:string>) AS pattern"
    accepted = seeds.selectExpr(
        "instance", "kind", "1D AS score", "0 AS round", null_pattern_expr
    )
    if edges.isEmpty():
        return accepted.limit(0)
    accepted = spill(accepted)
    for round_number in range(1, settings.rounds + 1):
        trusted = spill(_get_trusted_patterns(edges, accepted, settings))
        if trusted.isEmpty():
            break
        candidates = _find_plain_candidates(
            docs,
            trusted,
            _select_cue_patterns(trusted, edges, accepted, settings),
            edges,
            settings,
        )
        candidates = spill(candidates.join(accepted, "instance", "left_anti"))
        plain_edges = spill(
            _build_pattern_graph(_find_plain_mentions(docs, candidates)).join(
                graph, ["pattern", "instance"], "left_anti"
            )
        )
        degrees = (
            graph.unionByName(plain_edges)
            .groupBy("instance")
            .agg(*aliased_columns(degree="count(*)"))
        )
        trusted_edges = lookup_join(
            edges.drop("instances").unionByName(plain_edges.drop("mentions")),
            trusted,
            ["pattern"],
        )
        best_pattern_expr = "max(struct(confidence AS score, kind, pattern))"
        scored = trusted_edges.groupBy("instance").agg(
            *aliased_columns(best=best_pattern_expr, trusted="count(*)")
        )
        new_candidates = scored.join(accepted, "instance", "left_anti").join(
            degrees, "instance"
        )
        specific_candidates = new_candidates.filter(
            f"trusted >= {settings.min_specificity} * degree"
        )
        newly_accepted = spill(
            specific_candidates.selectExpr(
                "instance", "best.*", f"{round_number} AS round"
            )
        )
        if newly_accepted.isEmpty():
            break
        accepted = accepted.unionByName(newly_accepted)
        new_edges = spill(
            lookup_join(
                plain_edges,
                newly_accepted.select("instance"),
                ["instance"],
                "left_semi",
            )
        )
        if not new_edges.isEmpty():
            graph = graph.unionByName(new_edges)
            edges = _get_selective_edges(graph, docs, settings)
    return accepted.filter("round > 0")


def _build_pattern_graph(mentions: DataFrame) -> DataFrame:
    occurrences = mentions.selectExpr("instance", "explode(patterns) AS pattern")
    return spill(
        occurrences.groupBy("pattern", "instance").agg(
            *aliased_columns(mentions="count(*)")
        )
    )


def _select_cue_patterns(
    trusted: DataFrame,
    edges: DataFrame,
    accepted: DataFrame,
    settings: BootstrapSettings,
) -> DataFrame:
    """Return each trusted `pattern` with independent support, since context is the only evidence for a plain token.

    For example, if "on" gets its support from "me on", "on" alone does not indicate that a name follows.
    """
    supporting_edges = lookup_join(edges, trusted.select("pattern"), ["pattern"]).join(
        accepted, "instance", "left_semi"
    )
    multiword_edges = supporting_edges.filter(
        "pattern.side = 'before' AND contains(pattern.phrase, ' ')"
    )
    last_word_expr = "struct(pattern.side, substring_index(pattern.phrase, ' ', -1) AS phrase) AS pattern"
    independent_edges = supporting_edges.join(
        multiword_edges.selectExpr(last_word_expr, "instance"),
        ["pattern", "instance"],
        "left_anti",
    )
    return spill(
        independent_edges.groupBy("pattern")
        .count()
        .filter(f"count >= {settings.min_support}")
        .select("pattern")
    )


def _find_plain_candidates(
    docs: DataFrame,
    trusted: DataFrame,
    cue_patterns: DataFrame,
    edges: DataFrame,
    settings: BootstrapSettings,
) -> DataFrame:
    """Return the `instance` of each plain token that is adjacent to a cue pattern in any text.

    An instance with more than `max_degree` patterns in total cannot meet `min_specificity`.
    """
    patterns = trusted.select("pattern")
    phrases = spill(
        patterns.select(
            chunked_text_udf(_hash_phrases, "bigint")("pattern.phrase").alias("phrase")
        )
    )
    has_labels = not patterns.filter("pattern.phrase RLIKE '[:=]$'").isEmpty()
    search = partial(
        _find_tokens_near_phrases,
        collect_bloom_filter(build_bloom_filter(phrases, "phrase")),
        has_labels,
    )
    plain_edges = _build_pattern_graph(
        _search_documents(docs.limit(0) if cue_patterns.isEmpty() else docs, search)
    ).drop("mentions")
    trusted_edges = lookup_join(
        plain_edges.unionByName(edges.drop("instances")),
        patterns,
        ["pattern"],
        "left_semi",
    )
    max_degree = (
        count("*") / settings.min_specificity + 1
        if settings.min_specificity > 0
        else lit(math.inf)
    )
    candidates = (
        lookup_join(plain_edges, cue_patterns, ["pattern"], "left_semi")
        .select("instance")
        .distinct()
    )
    return (
        trusted_edges.groupBy("instance")
        .agg(max_degree.alias("max_degree"))
        .join(candidates, "instance", "left_semi")
    )


def _find_plain_mentions(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return plain-token mentions of each `instance` in `wanted`. The search may stop once it exceeds `max_degree`."""
    buckets = wanted.groupBy(
        *aliased_columns(cell=f"pmod(instance, {_DEGREE_BUCKETS})")
    ).agg(*aliased_columns(most="max(max_degree)"))
    bucket_table = buckets.toArrow()
    max_degrees = np.full(_DEGREE_BUCKETS, -1.0)
    max_degrees[bucket_table["cell"].to_numpy()] = bucket_table["most"].to_numpy()
    bloom_filter = collect_bloom_filter(build_bloom_filter(wanted, "instance"))
    mentions = _select_texts(docs if len(bucket_table) else docs.limit(0)).mapInArrow(
        lambda batches: _extract_mentions(
            _InstanceSearch(bloom_filter, max_degrees), batches
        ),
        _MENTION_SCHEMA,
    )
    return lookup_join(
        spill(mentions), wanted.select("instance"), ["instance"], "left_semi"
    )


def _search_documents(
    docs: DataFrame, search: Callable[[pa.Array], _SpanMatches]
) -> DataFrame:
    return _select_texts(docs).mapInArrow(
        partial(_extract_mentions, search), _MENTION_SCHEMA
    )


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(f"{DOCUMENT_KEY_EXPR} AS document", "text")


def _get_selective_edges(
    graph: DataFrame, docs: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    return spill(
        lookup_join(
            graph.drop("mentions"),
            _get_selective_patterns(graph, docs, settings),
            ["pattern"],
        )
    )


def _get_selective_patterns(
    graph: DataFrame, docs: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Return the patterns that meet `min_support` and `min_fill`, each with its number of `instances`."""
    pattern_counts = graph.groupBy("pattern").agg(
        *aliased_columns(instances="count(*)", mentions="sum(mentions)")
    )
    supported = spill(pattern_counts.filter(f"instances >= {settings.min_support}"))
    supported = spill(
        supported.withColumn(
            "phrase", chunked_text_udf(_hash_phrases, "bigint")("pattern.phrase")
        )
    )
    if not supported.isEmpty():
        count_phrases = partial(
            _count_phrases,
            collect_bloom_filter(build_bloom_filter(supported, "phrase")),
        )
        phrase_counts = docs.select("text").mapInArrow(
            count_phrases, "phrase bigint, uses bigint"
        )
        pattern_usage = supported.join(
            phrase_counts.groupBy("phrase").agg(*aliased_columns(uses="sum(uses)")),
            "phrase",
            "left",
        )
        supported = spill(
            pattern_usage.filter(f"mentions >= {settings.min_fill} * coalesce(uses, 0)")
        )
    return supported.select("pattern", "instances")


def _get_trusted_patterns(
    edges: DataFrame, accepted: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    accepted_edges = lookup_join(
        edges, accepted.select("instance", "kind", "score"), ["instance"]
    )
    confidence_expr = "round(sum(score) / (max(instances) + 1), 9)"
    aggregations = aliased_columns(
        support="count(*)", confidence=confidence_expr, kind="mode(kind, true)"
    )
    is_trusted = (
        f"support >= {settings.min_support} AND confidence >= {settings.min_confidence}"
    )
    return accepted_edges.groupBy("pattern").agg(*aggregations).filter(is_trusted)


@stored
def _find_spans_by_document(docs: DataFrame, settings: BootstrapSettings) -> DataFrame:
    mentions = spill(find_mentions(docs))
    location_cols = ("document", "start", "end")
    discovered = discover_identifiers(mentions, docs, settings).select(
        "instance", "kind", "score"
    )
    tokens = mentions.filter("kind IS NULL")
    if not discovered.isEmpty():
        tokens = tokens.unionByName(
            _find_plain_mentions(
                docs, discovered.withColumn("max_degree", lit(math.inf))
            )
        )
    discovered_spans = lookup_join(
        tokens.select(*location_cols, "instance"), discovered, ["instance"]
    )
    seed_spans = mentions.filter("kind IS NOT NULL").selectExpr(
        *location_cols, "kind", "1D AS score"
    )
    spans = seed_spans.union(
        discovered_spans.selectExpr(*location_cols, "concat('likely_', kind)", "score")
    )
    kind_rank_expr = (
        f"array_position(array({', '.join(map(literal, BASE_KINDS))}), kind)"
    )
    sorted_spans_expr = f"sort_array(collect_set(struct(start, {kind_rank_expr}, struct(kind, start, end, score) AS span))).span"
    return spans.groupBy("document").agg(*aliased_columns(spans=sorted_spans_expr))


def _extract_mentions(
    search: Callable[[pa.Array], _SpanMatches], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in (batch[rows] for rows in iter_text_chunks(batch["text"])):
            mentions = [
                (
                    row,
                    *span,
                    _hash_instance(text[span.start : span.end]),
                    extract_contexts(text, span),
                )
                for row, text, span in search(chunk["text"])
            ]
            if mentions:
                yield _build_mention_batch(chunk["document"], *zip(*mentions))


def _find_marked_tokens(texts: pa.Array) -> _SpanMatches:
    for row in _find_matching_rows(texts, MARKER_PATTERN):
        seeds = find_known_identifiers(text := texts[row].as_py())
        yield from (
            (row, text, span)
            for span in [*seeds, *find_candidate_identifiers(text, seeds)]
        )


def _find_tokens_near_phrases(
    wanted: np.ndarray, has_labels: bool, texts: pa.Array
) -> _SpanMatches:
    """Find plain tokens adjacent to a phrase that passes the `wanted` Bloom filter.

    Whole words are compared by hash. A label, or a word truncated by the context window, is only
    part of a word, so the words where these can occur are scanned too.
    """
    words = TokenizedTexts(pc.ascii_lower(texts))
    positions = np.arange(len(words.starts))
    unigram_hits = positions[might_contain(wanted, words.hashes.view(np.int64))]
    bigram_hits = positions[:-1][
        might_contain(wanted, words.run_hashes(positions[:-1], 2).view(np.int64))
    ]
    is_truncated = (
        words.ends - words.starts.take(positions - 2, mode="clip") > CONTEXT_CHARACTERS
    )
    is_truncated |= (
        words.ends.take(positions + 2, mode="clip") - words.starts > CONTEXT_CHARACTERS
    )
    candidate_positions = [
        unigram_hits + 1,
        bigram_hits + 2,
        bigram_hits - 1,
        positions[is_truncated],
    ]
    if has_labels:
        separator_offsets = np.flatnonzero(
            (words.data == ord(":")) | (words.data == ord("="))
        )
        candidate_positions.append(
            np.searchsorted(words.starts, separator_offsets, "right") - 1
        )
    candidates = list(
        _find_plain_tokens_in_words(
            texts,
            words,
            np.unique(np.concatenate(candidate_positions).clip(0, len(positions) - 1)),
        )
    )
    contexts = [
        [phrase for _, phrase in extract_contexts(text, span)]
        for _, text, span in candidates
    ]
    phrases = list(set(chain.from_iterable(contexts)))
    hashes = _hash_phrases(pc.ascii_lower(pa.array(phrases, pa.string()))).to_numpy()
    matched_phrases = set(compress(phrases, might_contain(wanted, hashes)))
    return compress(candidates, map(matched_phrases.intersection, contexts))


class _InstanceSearch:
    """Per-task search for plain tokens whose instance hash passes a Bloom filter.

    Words with no matching token are cached by hash and skipped afterwards. An instance is also skipped
    once its pattern count exceeds its maximum degree, which prunes common words early.
    """

    def __init__(self, wanted: np.ndarray, max_degrees: np.ndarray):
        self._wanted = wanted
        self._max_degrees = max_degrees
        self._settled_words = np.zeros(_WORD_CACHE_SIZE, np.int64)
        self._patterns: dict[int, set[int]] = defaultdict(set)

    def __call__(self, texts: pa.Array) -> _SpanMatches:
        words = TokenizedTexts(texts)
        hashes = words.hashes.view(np.int64)
        data = words.data.tobytes()
        cache_misses = np.flatnonzero(
            self._settled_words[hashes & (_WORD_CACHE_SIZE - 1)] != hashes
        )
        unique_hashes, first_indices, inverse_indices = np.unique(
            hashes[cache_misses], return_index=True, return_inverse=True
        )
        byte_ranges = zip(
            words.starts[cache_misses[first_indices]].tolist(),
            words.ends[cache_misses[first_indices]].tolist(),
        )
        tokens_by_word = [
            TOKEN.findall(data[start:end].decode()) for start, end in byte_ranges
        ]
        token_to_instance = self._sought(list(chain.from_iterable(tokens_by_word)))
        can_skip = np.fromiter(
            map(token_to_instance.keys().isdisjoint, tokens_by_word), bool
        )
        self._settled_words[unique_hashes[can_skip] & (_WORD_CACHE_SIZE - 1)] = (
            unique_hashes[can_skip]
        )
        for row, text, span in _find_plain_tokens_in_words(
            texts, words, cache_misses[~can_skip[inverse_indices]]
        ):
            instance = token_to_instance.get(text[span.start : span.end])
            if instance is not None and self._is_open(instance):
                if self._max_degrees[instance % _DEGREE_BUCKETS] < math.inf:
                    contexts = extract_contexts(text, span)
                    self._patterns[instance].update(
                        hash((side, phrase.encode().lower()))
                        for side, phrase in contexts
                    )
                yield row, text, span

    def _sought(self, tokens: list[str]) -> dict[str, int]:
        instances = np.fromiter(map(_hash_instance, tokens), np.uint64).view(np.int64)
        matches = compress(
            zip(tokens, instances.tolist()),
            might_contain(self._wanted, instances).tolist(),
        )
        return {
            token: instance for token, instance in matches if self._is_open(instance)
        }

    def _is_open(self, instance: int) -> bool:
        return (
            len(self._patterns.get(instance, ()))
            <= self._max_degrees[instance % _DEGREE_BUCKETS]
        )


def _find_plain_tokens_in_words(
    texts: pa.Array, words: TokenizedTexts, word_indices: np.ndarray
) -> _SpanMatches:
    """Yield the plain tokens in the words at `word_indices`, which must be in ascending order."""
    if not len(word_indices):
        return
    rows = np.searchsorted(words.bounds, word_indices, "right") - 1
    continuation_bytes = np.flatnonzero(words.data >> 6 == 2)
    text_starts, starts, ends = (
        offsets - np.searchsorted(continuation_bytes, offsets)
        for offsets in (
            words.byte_bounds[rows],
            words.starts[word_indices],
            words.ends[word_indices],
        )
    )
    char_ranges = list(
        zip((starts - text_starts).tolist(), (ends - text_starts).tolist())
    )
    bounds = run_offsets(rows)
    selected_texts = texts.take(rows[bounds[:-1]])
    marker_flags = pc.match_substring_regex(selected_texts, MARKER_PATTERN).to_pylist()
    for (start, end), text, has_marker in zip(
        pairwise(bounds.tolist()), selected_texts.to_pylist(), marker_flags
    ):
        yield from (
            (int(rows[start]), text, span)
            for span in find_plain_tokens(text, char_ranges[start:end], has_marker)
        )


def _find_matching_rows(texts: pa.Array, pattern: str) -> list[int]:
    return pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist()


def _hash_instance(token: str) -> int:
    return xxhash.xxh64_intdigest(token.lower().encode())


def _build_mention_batch(
    documents: pa.Array, rows, kinds, starts, ends, instances, mention_contexts
) -> pa.RecordBatch:
    sides = pa.array(
        [side for contexts in mention_contexts for side, _ in contexts], pa.string()
    )
    phrases = pa.array(
        [phrase for contexts in mention_contexts for _, phrase in contexts], pa.string()
    )
    patterns = pa.StructArray.from_arrays(
        [sides, pc.ascii_lower(phrases)], ["side", "phrase"]
    )
    return pa.record_batch(
        {
            "document": documents.take(list(rows)),
            "kind": pa.array(kinds, pa.string()),
            "start": pa.array(starts, pa.int32()),
            "end": pa.array(ends, pa.int32()),
            "instance": np.array(instances, np.uint64).view(np.int64),
            "patterns": pa.ListArray.from_arrays(
                group_offsets(list(map(len, mention_contexts))).astype(np.int32),
                patterns,
            ),
        }
    )


def _hash_phrases(phrases: pa.Array) -> pa.Array:
    words = TokenizedTexts(phrases)
    return pa.array(words.run_hashes(words.bounds[:-1], words.counts).view(np.int64))


def _count_phrases(
    wanted: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield per-batch counts of the unigrams and bigrams that pass the `wanted` Bloom filter."""
    for batch in batches:
        chunk_counts = []
        for rows in iter_text_chunks(batch["text"]):
            words = TokenizedTexts(pc.ascii_lower(batch["text"][rows]))
            hashes = np.concatenate(
                [words.hashes, words.run_hashes(words.windows(2)[1], 2)]
            ).view(np.int64)
            phrases, counts = np.unique(
                hashes[might_contain(wanted, hashes)], return_counts=True
            )
            chunk_counts.append(pa.table({"phrase": phrases, "uses": counts}))
        totals = (
            pa.concat_tables(chunk_counts)
            .group_by("phrase", use_threads=False)
            .aggregate([("uses", "sum")])
        )
        yield from totals.rename_columns(["phrase", "uses"]).to_batches()


def _redact(texts: pa.Array, found: pa.Array) -> pa.Array:
    redacted = []
    for text, entries in zip(texts.to_pylist(), found.to_pylist()):
        spans = [
            Span(entry["kind"], entry["start"], entry["end"]) for entry in entries or ()
        ]
        # Redacting one identifier can expose an adjacent one, such as a card number after an address, so rescan.
        while spans:
            text = replace_spans(
                text,
                spans,
                lambda span: f"[{span.kind.removeprefix('likely_').upper()}]",
            )
            spans = find_known_identifiers(text)
        redacted.append(text)
    return pa.array(redacted, pa.string())
