"""Property-based tests for the plain Python helpers."""

import pyarrow as pa
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cardwarden.operators.graph_tasks import contract_chunks
from cardwarden.sources.object_export import safe_name
from cardwarden.sources.xlsx import decode_workbooks, read_sheet
from tests.support import BASE_DATE, make_workbook

deterministic_settings = settings(
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.too_slow],
)

cell_texts = st.text(
    st.characters(exclude_categories=["Cc", "Cs", "Cn"], exclude_characters="_"),
    max_size=8,
)
cells = st.none() | st.integers(0, 99_999) | cell_texts
nodes = st.sampled_from(["", *"abcdefghijя"])


@deterministic_settings
@given(st.lists(st.tuples(cells, cells), max_size=5), st.booleans())
def test_cell_values_round_trip_through_workbook(rows, use_inline_strings):
    expected = [
        (
            row_number,
            [
                None if value is None else (str(value), isinstance(value, int))
                for value in row
            ],
        )
        for row_number, row in enumerate(rows, start=2)
        if row != (None, None)
    ]
    assert (
        list(
            read_sheet(
                make_workbook([("a", "b"), *rows], use_inline_strings), ["a", "b"]
            )
        )
        == expected
    )


def test_corrupt_workbook_never_crashes_decoder_or_alters_rows():
    valid_workbook = make_workbook([["a"], ["text"]])
    # Simulate corruption: at each offset, either invert the byte or truncate the file.
    corrupt_workbooks = [
        valid_workbook[:offset]
        + bytes([valid_workbook[offset] ^ 255])
        + valid_workbook[offset + 1 :]
        for offset in range(len(valid_workbook))
    ]
    corrupt_workbooks += [
        valid_workbook[:offset] for offset in range(len(valid_workbook))
    ]
    input_batch = pa.RecordBatch.from_pylist(
        [
            {"object_key": "k", "batch_date": BASE_DATE, "content": content}
            for content in corrupt_workbooks
        ]
    )
    for batch in decode_workbooks(["a"], [input_batch]):
        status, *rows = batch.to_pylist()
        assert [row["cells"][0]["text"] for row in rows] == (
            [] if status["problem"] else ["text"]
        )


@deterministic_settings
@given(st.text(max_size=5), st.text(max_size=5))
def test_safe_name_returns_unique_non_hidden_path_segment(name, other_name):
    assert safe_name(name)[0] not in "._" and "/" not in safe_name(name)
    assert (safe_name(name) == safe_name(other_name)) == (name == other_name)


def find_connected_components(edges) -> set[frozenset]:
    components = set()
    for edge in edges:
        overlapping = {component for component in components if component & set(edge)}
        components = components - overlapping | {frozenset(edge).union(*overlapping)}
    return {component for component in components if len(component) > 1}


@deterministic_settings
@given(st.lists(st.tuples(nodes, nodes), min_size=1, max_size=20), st.integers(1, 20))
def test_contraction_preserves_components_and_assigns_smaller_parents(
    edges, edges_per_chunk
):
    input_batch = pa.record_batch(
        list(map(list, zip(*edges))), names=["node", "parent"]
    )
    contracted_edges = [
        tuple(row.values())
        for batch in contract_chunks(edges_per_chunk, [input_batch])
        for row in batch.to_pylist()
    ]
    assert find_connected_components(contracted_edges) == find_connected_components(
        edges
    )
    assert all(parent < node for node, parent in contracted_edges)
