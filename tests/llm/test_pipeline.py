import numpy as np
import pytest

import corpus_pipeline
from cardwarden.llm.identifiers import find_known_identifiers
from cardwarden.llm.jobs import read_table
from cardwarden.scratch import spill
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    collect_sorted_rows,
    get_sample_dir,
    read_sample_rows,
)
from tests.llm.test_packing import (
    check_and_get_sequence_lengths,
    compute_expected_pieces,
)
from tests.llm.test_simhash import compute_expected_clusters


def collect_stage_outputs(spark, docs) -> list:
    outputs = [docs]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(spill(stage(spark, outputs[-1], get_sample_dir())))
    return outputs[1:]


def test_each_stage_processes_previous_stage_output(spark):
    docs = read_table(spark, get_sample_dir(), "documents")
    outputs = collect_stage_outputs(spark, docs)
    assert all(df.dtypes == docs.dtypes for df in outputs[:-1])
    filtered, deduplicated, redacted, resampled = (
        {row.doc_id: row for row in df.collect()} for df in outputs[:-1]
    )

    assert (
        np.mean(
            [
                (label["doc_id"] in filtered) == label["quality"]
                for label in read_sample_rows("labels")
            ]
        )
        > 0.98
    )
    assert (
        set(deduplicated)
        == {
            cluster_id
            for *_, cluster_id in compute_expected_clusters(list(filtered.values()))
        }
        != set(filtered)
    )
    assert set(redacted) == set(deduplicated)
    assert all(
        not find_known_identifiers(row.text) and row.n_chars == len(row.text)
        for row in redacted.values()
    )
    assert all(
        (row == redacted[doc_id]) != bool(find_known_identifiers(row.text))
        for doc_id, row in deduplicated.items()
    )
    assert resampled.items() < redacted.items() and outputs[3].count() == len(resampled)

    expected_pieces = [
        piece
        for row in resampled.values()
        for piece in compute_expected_pieces(row.doc_id, row.text, 2048)
    ]
    assert collect_sorted_rows(
        outputs[4], "doc_id", "piece", "start", "length", "ids"
    ) == sort_rows(expected_pieces)
    assert max(check_and_get_sequence_lengths(outputs[4].collect())) == 2048
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, get_sample_dir())
    ) == collect_sorted_rows(outputs[4])


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, name, stage):
    docs = make_corpus(spark, EDGE_CASE_ROWS, clashing=True)
    docs = docs.selectExpr(
        "*", "bigint(length(text)) AS n_chars", "map(1, 2) AS length"
    )
    result_df = stage(spark, docs, get_sample_dir())
    assert result_df.collect() and (
        name == "packing" or result_df.dtypes == docs.dtypes
    )
    assert stage(spark, docs.limit(0), get_sample_dir()).collect() == []
