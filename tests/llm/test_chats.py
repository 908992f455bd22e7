"""All chat turns in these tests are synthetic."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cardwarden.llm import jobs
from cardwarden.llm.chats import ChatTemplate, format_chats
from cardwarden.llm.plain_sql import load_sql
from tests.llm.support import sort_rows, collect_sorted_rows, get_sample_dir, table

CHAT_LOG_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
        "part": pa.string(),
    }
)

PLAIN_TEMPLATE = ChatTemplate("<<", ":", ">>", " ")


def make_turns(conv_id: int, *texts: str, first: int = 0) -> list[tuple]:
    return [
        (conv_id, first + turn, ("user", "assistant")[turn % 2], text)
        for turn, text in enumerate(texts)
    ]


def test_drops_prefix_and_duplicate_conversations(spark):
    rows = (
        make_turns(1, "hi")
        + make_turns(2, "hi", "yes?", first=5)
        + make_turns(3, "hi", "yes?", "bye")
        + make_turns(4, "hi", "né😀")
    )
    rows += (
        make_turns(5, "hi", "né😀")
        + make_turns(6, "yes?", "hi")
        + [(7, 0, "assistant", "hi")]
    )
    assert collect_sorted_rows(
        format_chats(
            spark.createDataFrame(table(CHAT_LOG_SCHEMA, rows)), PLAIN_TEMPLATE
        )
    ) == [
        (3, 0, 3, 1, "<<user:hi>> <<assistant:yes?>> <<user:bye>> ", [(24, 30)]),
        (4, 0, 2, 2, "<<user:hi>> <<assistant:né😀>> ", [(24, 29)]),
        (6, 0, 2, 1, "<<user:yes?>> <<assistant:hi>> ", [(26, 30)]),
        (7, 0, 1, 1, "<<assistant:hi>> ", [(12, 16)]),
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 9, None, None),
        (1, 9, None, ""),
        (1, -1, "user", "a>> <<assistant:b"),
    ]
    rows += [
        (None, 0, "user", "lost"),
        (2, 0, "user", "x" * 10**6),
        (3, 0, "u", "a"),
        (3, 0, "u", "b"),
    ]
    rows += [(4, 0, "u", "b"), (4, 0, "u", "a")]
    chats = {
        row.conv_id: row
        for row in format_chats(
            spark.createDataFrame(table(CHAT_LOG_SCHEMA, rows * 2)), PLAIN_TEMPLATE
        ).collect()
    }
    assert sorted(chats) == [1, 2, 3]
    assert (
        chats[1].text == "<<user:a> > < <assistant:b>> <<unknown:>> <<user:last>> "
        and chats[1].trained_spans == []
    )
    assert len(chats[2].text) == 10**6 + 10 and (
        chats[3].n_turns,
        chats[3].copies,
    ) == (2, 2)
    assert (
        format_chats(spark.createDataFrame(table(CHAT_LOG_SCHEMA, []))).collect() == []
    )


@pytest.fixture(params=["sample", "snapshots"])
def data_dir(request, tmp_path):
    if request.param == "sample":
        return get_sample_dir()
    rng = random.Random(0)
    long_chat = [f"turn {i}" for i in range(1500)]
    rows = [
        row
        for conv_id in range(150)
        for row in make_turns(conv_id, *rng.choices("ab", k=rng.randint(1, 7)))
    ]
    rows += (
        make_turns(200, *long_chat[:1400])
        + make_turns(201, *long_chat)
        + make_turns(202, "other <|im_end|>", *long_chat[1:600])
    )
    pq.write_table(table(CHAT_LOG_SCHEMA, rows), tmp_path / "conversations.parquet")
    return str(tmp_path)


def test_job_matches_reference_sql_across_multiple_partitions(spark, data_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/conversations.parquet").create_view(
        "conversations"
    )
    expected = connection.execute(load_sql("formatted_chats")).fetchall()
    assert collect_sorted_rows(jobs.formatted_chats(session, data_dir)) == sort_rows(
        expected
    )
