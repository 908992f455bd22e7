"""Builders for small test inputs. All people, cards and passports in the tests are synthetic."""

import io
import zipfile
from collections import Counter
from datetime import date, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa

from cardwarden.schemas import (
    ACCOUNTS,
    BLACKLIST,
    CARDS,
    CLIENTS,
    DELIVERED_TABLES,
    TERMINALS,
    TRANSACTIONS,
)
from cardwarden.sources.deliveries import Deliveries

BASE_DATE = date(2021, 3, 1)
BASE_TIMESTAMP = datetime(2021, 3, 1, 12)
HEADER = ";".join(TRANSACTIONS.source_columns)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def date_at(offset: int) -> date:
    return BASE_DATE + timedelta(offset)


def timestamp_at(second: int) -> datetime:
    return BASE_TIMESTAMP + timedelta(seconds=second)


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples in column order or from dicts. Missing columns are null."""
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[data_type])
            for name, data_type in map(str.split, schema.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [r if isinstance(r, dict) else dict(zip(arrow_schema.names, r)) for r in rows],
        arrow_schema,
    )


def make_df(spark, schema: str, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def to_multiset(rows, *columns) -> Counter:
    """Return the rows of a DataFrame, Arrow table or list as a multiset, rounding floats for stable comparison."""
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    elif hasattr(rows, "collect"):
        rows = (rows.selectExpr(*columns) if columns else rows).collect()
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows
    )


def values(df, column: str) -> list:
    return sorted(
        (row[0] for row in df.selectExpr(column).collect()),
        key=lambda v: (v is not None, v),
    )


def make_raw_df(spark, spec, rows):
    """Build a raw source DataFrame. By default, `row_id` is sequential and `batch_date` is `BASE_DATE`."""
    return make_df(
        spark,
        spec.source_schema,
        [
            {"row_id": row_id, "batch_date": BASE_DATE, **row}
            for row_id, row in enumerate(rows)
        ],
    )


def make_transaction(
    transaction_id,
    second=0,
    amount="100",
    result="SUCCESS",
    card="c1",
    terminal="t1",
    **overrides,
) -> dict:
    return {
        "transaction_id": transaction_id,
        "transaction_date": str(timestamp_at(second)),
        "amount": amount,
        "card_num": card,
        "oper_type": "PAYMENT",
        "oper_result": result,
        "terminal": terminal,
        **overrides,
    }


def make_terminal(terminal_id="t1", city="A", **extra_fields) -> dict:
    address = f"{city} street"
    return dict(
        terminal_id=terminal_id,
        terminal_type="POS",
        terminal_city=city,
        terminal_address=address,
        **extra_fields,
    )


def make_deliveries(spark, rows_by_table: dict) -> Deliveries:
    """Build `Deliveries` from rows keyed by table spec. Omitted tables are empty."""
    return Deliveries(
        spark, lambda spec: make_raw_df(spark, spec, rows_by_table.get(spec, ()))
    )


def make_single_card_clients(clients: list[dict]) -> dict:
    """Return rows keyed by table spec, where client k0 has account a0 and card c0, and so on."""
    return {
        CLIENTS: [{"client_id": f"k{i}", **client} for i, client in enumerate(clients)],
        ACCOUNTS: [
            {"account": f"a{i}", "client": f"k{i}"} for i in range(len(clients))
        ],
        CARDS: [{"card_num": f"c{i}", "account": f"a{i}"} for i in range(len(clients))],
    }


def make_single_client_deliveries(
    spark, lines=(), client=None, account=None, blacklist=(), terminals=None
) -> Deliveries:
    """Build `Deliveries` for one client with cards c1 and c2 on one account.

    Terminals default to t1 in city A and t2 in city B.
    """
    default_client = dict(
        client_id="k1",
        last_name="Last",
        first_name="First",
        patronymic="Middle",
        passport_num="p1",
    )
    rows_by_table = {
        TRANSACTIONS: lines,
        CLIENTS: [{**default_client, **(client or {})}],
        ACCOUNTS: [{"account": "a1", "client": "k1", **(account or {})}],
        CARDS: [{"card_num": card, "account": "a1"} for card in ("c1", "c2")],
        TERMINALS: terminals or [make_terminal("t1", "A"), make_terminal("t2", "B")],
        BLACKLIST: [
            {"entry_date": BASE_DATE, "passport": passport} for passport in blacklist
        ],
    }
    return make_deliveries(spark, rows_by_table)


def make_transaction_file(*lines: dict | str) -> bytes:
    csv_lines = (
        row if isinstance(row, str) else ";".join(map(str, row.values()))
        for row in lines
    )
    return "\n".join([HEADER, *csv_lines]).encode()


def make_workbook(rows, inline: bool = False) -> bytes:
    """Build an XLSX workbook with `rows` in its first worksheet, stored as sheet2. None cells are omitted."""
    shared_strings = []

    def render_cell(cell_ref: str, value) -> str:
        if not isinstance(value, str):
            return f'<c r="{cell_ref}"><v>{value}</v></c>'
        text_runs = "".join(
            f'<r><t xml:space="preserve">{escape(part)}</t></r>'
            for part in (value[:2], value[2:])
        )
        if inline:
            return f'<c r="{cell_ref}" t="inlineStr"><is>{text_runs}</is></c>'
        shared_strings.append(f"<si>{text_runs}<rPh><t>reading aid</t></rPh></si>")
        return f'<c r="{cell_ref}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    rows_xml = "".join(
        f'<row r="{n}">{"".join(render_cell(f"{chr(65 + i)}{n}", v) for i, v in enumerate(row) if v is not None)}</row>'
        for n, row in enumerate(rows, start=1)
    )
    return pack_workbook(rows_xml, "".join(shared_strings))


def pack_workbook(rows_xml: str, shared_strings_xml: str = "") -> bytes:
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    relationships_ns = (
        "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    )
    members = {
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{relationships_ns}"><sheets>'
        '<sheet name="data" sheetId="2" r:id="b"/><sheet name="notes" sheetId="1" r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": "<Relationships>"
        f'<Relationship Id="a" Type="{relationships_ns}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="b" Type="{relationships_ns}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
        f'<Relationship Id="c" Type="{relationships_ns}/sharedStrings" Target="sharedStrings.xml"/></Relationships>',
        "xl/worksheets/sheet1.xml": f"<worksheet {main_xmlns}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {main_xmlns}><sheetData>{rows_xml}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f"<sst {main_xmlns}>{shared_strings_xml}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def write_landing_files(
    folder: Path,
    batch_date: date = BASE_DATE,
    lines=(),
    terminals=(),
    passports=(),
    leave_out: str = "",
) -> None:
    """Write a branch's three landing files for `batch_date`, skipping the feed named by `leave_out`."""
    files = {
        "transactions_{}.txt": make_transaction_file(*lines),
        "terminals_{}.xlsx": make_workbook(
            [TERMINALS.columns, *(list(row.values()) for row in terminals)]
        ),
        "passport_blacklist_{}.xlsx": make_workbook(
            [["date", "passport"], *([44256, passport] for passport in passports)]
        ),
    }
    folder.mkdir(parents=True, exist_ok=True)
    for name_template, content in files.items():
        if not (leave_out and name_template.startswith(leave_out)):
            (folder / name_template.format(f"{batch_date:%d%m%Y}")).write_bytes(content)


def data_files(folder: str) -> dict[Path, int]:
    """Map a table's Parquet files to their modification times so tests can detect rewrites."""
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in [
        *(spec.name for spec in DELIVERED_TABLES),
        "landing_files",
        "stored_terminal_dim",
        "fraud_labels",
    ]:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection
