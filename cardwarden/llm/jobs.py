"""Predefined jobs that each apply one operator, with production settings, to a directory of Parquet tables.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality), `embeddings`
(vec_id, embedding) and `conversations` (conv_id, turn, role, text). The jobs output digests instead of
texts and tokens, so that two runs or two versions of a corpus are cheap to compare.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cardwarden.functions.sql import literal, is_in
from cardwarden.llm import identifiers, secret_scan
from cardwarden.llm.chats import format_chats
from cardwarden.llm.domains import DomainModel, fit_domain_model
from cardwarden.llm.embeddings import near_duplicate_vectors
from cardwarden.llm.minhash import similarity_classes
from cardwarden.llm.mixing import Mixture, mixing_rates
from cardwarden.llm.packing import assign_sequences, tokenize_and_split
from cardwarden.llm.personal_data import find_personal_data
from cardwarden.llm.quality import (
    MIN_SCORE,
    QualityModel,
    fit_quality_model,
    score_quality,
)
from cardwarden.llm.simhash import near_duplicate_groups
from cardwarden.llm.substrings import remove_repeated_passages
from cardwarden.llm.tokens import Vocabulary

# Hold out a quarter of the labels from training to evaluate the classifier.
HOLDOUT_CONDITION = "coalesce(crc32(string(doc_id)) % 4 = 2, false)"

# Target fraction of tokens for each language.
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labels outside the holdout set."""
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(f"NOT {HOLDOUT_CONDITION}")
        .selectExpr("doc_id", "quality AS label")
    )
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def train_language_classifier(docs: DataFrame) -> DomainModel:
    """Train the domain classifier on the documents that have a language label."""
    return fit_domain_model(docs.selectExpr("text", "lang AS domain"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, whether it meets `MIN_SCORE`, and whether its label was held out."""
    scored = score_quality(
        read_table(spark, data_dir, "documents"), train_quality_model(spark, data_dir)
    )
    return scored.selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "score",
        f"int(score >= {MIN_SCORE}D) AS predicted",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts of those that look live or are widely copied examples."""
    findings = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    verdict_count_exprs = (
        f"size(filter(secrets, span -> span.verdict = '{verdict}')) AS n_{verdict}"
        for verdict in ("live", "example")
    )
    return findings.selectExpr(
        "doc_id",
        *_span_summary_exprs("secrets", secret_scan.BASE_KINDS),
        *verdict_count_exprs,
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's personal data spans, matched by a known format or discovered from context."""
    findings = find_personal_data(read_table(spark, data_dir, "documents"))
    discovered_count_expr = (
        "size(filter(spans, span -> span.score < 1)) AS n_discovered"
    )
    return findings.selectExpr(
        "doc_id",
        *_span_summary_exprs("spans", identifiers.BASE_KINDS),
        discovered_count_expr,
    )


def minhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smallest id in each document's similarity class (texts that share 80% of their shingles)."""
    return similarity_classes(read_table(spark, data_dir, "documents")).drop("document")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and group, along with the search recall."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in a packed training sequence, with a checksum of its tokens."""
    pieces = tokenize_and_split(read_table(spark, data_dir, "documents"), Vocabulary())
    return assign_sequences(
        pieces.selectExpr(
            "doc_id", "piece", "start", "length", "crc32(ids) AS ids_crc32"
        )
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed as repeats of earlier passages, and a digest of the rest."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    normalised_text_expr = (
        r"trim(regexp_replace(coalesce(text, ''), r'\s{2,}|[\t-\r]', ' '))"
    )
    return cleaned.selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        f"sha2({normalised_text_expr}, 256) AS kept_sha256",
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations in ChatML with their training spans, excluding snapshots of longer conversations."""
    chats = format_chats(read_table(spark, data_dir, "conversations"))
    spans_expr = "array_join(transform(trained_spans, span -> concat_ws(':', span.start, span.end)), ',') AS trained_spans"
    return chats.selectExpr("conv_id", "part", "n_turns", "copies", "text", spans_expr)


def language_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document sampling rates that give each language its target fraction of tokens."""
    docs = read_table(spark, data_dir, "documents")
    rates = mixing_rates(
        docs,
        train_language_classifier(docs),
        Vocabulary().count("text"),
        Mixture(LANGUAGE_WEIGHTS),
    )
    return rates.selectExpr(
        "doc_id",
        "n_tokens",
        "domain",
        "to_json(posteriors) AS posteriors",
        "rate",
        "copies",
    )


def _span_summary_exprs(spans_column: str, base_kinds: Sequence[str]) -> list[str]:
    """Build SQL expressions for a count per base kind, a digest of the base spans, and all spans as "kind:start:end"."""

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    count_exprs = [
        f"bigint(size(filter({spans_column}, span -> span.kind = {literal(kind)}))) AS n_{kind}"
        for kind in base_kinds
    ]
    base_spans_expr = (
        f"filter({spans_column}, span -> {is_in('span.kind', base_kinds)})"
    )
    return [
        *count_exprs,
        f"sha2({format_spans(base_spans_expr)}, 256) AS base_sha256",
        f"{format_spans(spans_column)} AS spans",
    ]
