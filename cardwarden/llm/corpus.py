"""Join per-document findings back to the corpus while shuffling as little text as possible."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from cardwarden.llm.sieve import (
    build_bloom_filter,
    split_by_bloom_filter,
    unique_column_name,
)

# Join key that distinguishes rows with duplicate or null ids. Struct equality treats null fields as equal.
DOCUMENT_KEY_EXPR = (
    "named_struct('doc_id', bigint(doc_id), 'text_hash', xxhash64(text))"
)


def attach_findings(
    docs: DataFrame, findings: DataFrame, key_expr: str = DOCUMENT_KEY_EXPR
) -> DataFrame:
    """Left-join `findings`, which has one row per `document`, to `docs`. Unmatched rows get nulls.

    Rows ruled out by a Bloom filter on the ids bypass the join, so their text is not shuffled.
    """
    docs = docs.drop(*(column for column in findings.columns if column != "document"))
    candidate_docs, unmatched_docs = _prefilter_by_id(docs, findings)
    null_columns = {
        field.name: lit(None).cast(field.dataType)
        for field in findings.drop("document").schema
    }
    return _join_findings(candidate_docs, findings, key_expr, "left").union(
        unmatched_docs.withColumns(null_columns)
    )


def select_docs_with_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Return `text` and the finding columns for the rows that have a finding."""
    candidate_docs, _ = _prefilter_by_id(docs.select("doc_id", "text"), findings)
    return _join_findings(candidate_docs, findings, DOCUMENT_KEY_EXPR, "inner").drop(
        "doc_id"
    )


def _prefilter_by_id(
    docs: DataFrame, findings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    return split_by_bloom_filter(
        docs,
        "xxhash64(bigint(doc_id))",
        build_bloom_filter(findings, "xxhash64(document.doc_id)"),
    )


def _join_findings(
    docs: DataFrame, findings: DataFrame, key_expr: str, how: str
) -> DataFrame:
    key_column = unique_column_name(docs, "document")
    renamed = findings.withColumnRenamed("document", key_column)
    return docs.join(renamed, expr(f"{key_column} = {key_expr}"), how).drop(key_column)
