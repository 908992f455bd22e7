"""Small synthetic test corpora and reference implementations of logic shared by the operators."""

import os
import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# The operators' intermediate and output column names, given to unrelated columns to test for name collisions.
CONFLICTING_COLUMNS = (
    "document",
    "cell",
    "bits",
    "node",
    "bucket",
    "copies",
    "is_first",
    "repeats",
    "result",
    "label",
    "a.b",
)


def generate_text(seed: int, num_words: int, alphabet: str = "aeinorstlh") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    )


def mutate_text(text: str, seed: int, num_changes: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = generate_text(rng.randrange(10**9), 1, "qwxyz")
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, generate_text(1, 40), "en", "web"),
    (1, generate_text(1, 40), "en", "web"),
    (1, generate_text(2, 40), "en", None),
    (2, generate_text(2, 40), None, "web"),
    (3, None, None, None),
    (4, "", "de", "books"),
    (5, " \t\n\x0b\x0c\r", "de", "books"),
    (None, generate_text(1, 40), "en", "web"),
    (None, generate_text(3, 40), "en", "web"),
    (None, None, None, None),
    (-7, "One", "en", "web"),
    (8, "ÄÖ two Words 😀\x00\x1c\x85", "de", "web"),
    (9, generate_text(4, 120_000), "en", "books"),
    (10, "x" * 300_000 + " " + "7" * 100_000, "en", "web"),
    (
        2**63 - 1,
        f"  {generate_text(5, 3)}\n\n{generate_text(2, 40)}\t{generate_text(6, 2)} ",
        "en",
        "web",
    ),
]


def table(schema: pa.Schema, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from tuples, padding short rows with nulls."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_corpus(spark, rows: Iterable[tuple], clashing: bool = False):
    docs = table(DOCUMENT_SCHEMA, rows)
    for name in CONFLICTING_COLUMNS if clashing else ():
        docs = docs.append_column(name, pa.array(["mine"] * len(docs), pa.string()))
    return spark.createDataFrame(docs).coalesce(3)


def collect_sorted_rows(df, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def preserves_conflicting_columns(df) -> bool:
    values = df.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS)).collect()
    return set(map(tuple, values)) == {("mine",) * len(CONFLICTING_COLUMNS)}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_component_ids(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the smallest id in each row's connected component. Edges are pairs of row indices."""
    components = [{node} for node in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    return [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]


def get_sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def read_sample_rows(table_name: str) -> list[dict]:
    return pq.read_table(f"{get_sample_dir()}/{table_name}.parquet").to_pylist()
