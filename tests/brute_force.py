"""Row-by-row reference implementation of the file loads in plain Python, sharing no logic with the library."""

import csv
import io
import re
import zipfile
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from xml.dom import minidom

import duckdb
import pyarrow.parquet as pq

from cardwarden.queries.plain_sql import get_job_sql
from cardwarden.schemas import BANK_TABLES
from cardwarden.sources.feeds import FEEDS
from tests.support import HEADER, make_arrow_table, connect_duckdb

_FILE_KEY_PATTERN = re.compile(
    r"([^/]*)/(?:(transactions)_(\d{8})\.txt|(terminals|passport_blacklist)_(\d{8})\.xlsx)"
)
_KEY_POSITION = {"transactions": 0, "terminals": 0, "passport_blacklist": 1}


def read_feed_files(data_dir: str):
    """Yield the object key, folder, feed, date and numbered rows of each readable feed file, ordered by key."""
    for row in (
        pq.read_table(f"{data_dir}/landing_files.parquet")
        .sort_by("object_key")
        .to_pylist()
    ):
        if match := _FILE_KEY_PATTERN.fullmatch(row["object_key"]):
            feed = match[2] or match[4]
            content = row["file_bytes"]
            try:
                day = datetime.strptime(match[3] or match[5], "%d%m%Y").date()
                rows = (
                    _parse_text_rows(content)
                    if feed == "transactions"
                    else _parse_sheet_rows(content, feed)
                )
            except (ValueError, KeyError, zipfile.BadZipFile):
                continue
            yield row["object_key"], match[1], feed, day, rows


def stage(data_dir: str, day: date) -> tuple[dict, list]:
    """Return each feed's staged rows by key, and the row counts for each loaded file."""
    files = [file for file in read_feed_files(data_dir) if file[3] == day]
    files_per_folder = Counter(file[1] for file in files)
    staged = {feed: {} for feed in FEEDS}
    file_stats = []
    for object_key, folder, feed, _, rows in files:
        if files_per_folder[folder] == 3:
            valid_rows = [row for row in rows.values() if _is_valid(feed, row)]
            count_before = len(staged[feed])
            for row in valid_rows:
                key = row[_KEY_POSITION[feed]]
                staged[feed].setdefault(
                    int(key) if feed == "transactions" else key, row
                )
            new_rows = list(staged[feed].values())[count_before:]
            amount = (
                sum(_parse_amount(row[2]) for row in new_rows)
                if feed == "transactions"
                else None
            )
            file_stats.append(
                (
                    object_key,
                    feed,
                    len(new_rows),
                    len(rows) - len(valid_rows),
                    len(valid_rows) - len(new_rows),
                    amount,
                )
            )
    return staged, file_stats


def compute_daily_reports(data_dir: str, days: list[date]) -> list[list[tuple]]:
    """Compute the report after each daily load by running the rules' reference SQL on the data loaded so far."""
    source_db = connect_duckdb(data_dir)
    loaded_db = duckdb.connect()
    source_db.execute(f"CREATE TABLE outcomes AS {get_job_sql('stage_bank_tables')}")
    for spec in BANK_TABLES:
        staged_ids_sql = f"SELECT row_id FROM outcomes WHERE source_table = '{spec.name}' AND status = 'staged'"
        loaded_db.register(
            spec.name,
            source_db.sql(
                f"FROM {spec.name} WHERE row_id IN ({staged_ids_sql})"
            ).to_arrow_table(),
        )
    card_numbers = {
        number.strip()
        for (number,) in loaded_db.sql("SELECT card_num FROM bank_cards").fetchall()
    }

    tables, reports = {feed: [] for feed in FEEDS}, []
    for day in days:
        for feed, rows in stage(data_dir, day)[0].items():
            if feed == "transactions":
                rows = {
                    key: [key, *row[1:]]
                    for key, row in rows.items()
                    if row[3] in card_numbers
                }
            tables[feed] += [(day, *row) for row in rows.values()]
            numbered_rows = [(row_id, *row) for row_id, row in enumerate(tables[feed])]
            loaded_db.register(
                FEEDS[feed].name,
                make_arrow_table(FEEDS[feed].source_schema, numbered_rows),
            )
        reports.append(
            loaded_db.sql(
                get_job_sql("run_backfill").replace("2021-03-01", str(day))
            ).fetchall()
        )
    return reports


def _parse_text_rows(content: bytes) -> dict[int, list]:
    header, *lines = re.split("\r?\n", content.decode("utf-8-sig"))
    if header != HEADER:
        raise ValueError(header)
    rows = enumerate(csv.reader(lines, delimiter=";"), start=2)
    return {
        line_number: [field or None for field in fields]
        for line_number, fields in rows
        if fields
    }


def _parse_sheet_rows(content: bytes, feed: str) -> dict[int, list]:
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(member: str, tag: str) -> list:
        return minidom.parseString(archive.read(member)).getElementsByTagName(tag)

    def get_text(node, tag: str) -> str:
        parts = (
            part
            for part in node.getElementsByTagName(tag)
            if part.parentNode.tagName != "rPh"
        )
        return "".join(child.data for part in parts for child in part.childNodes)

    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target").removeprefix("/xl/")
        for rel in relationships
    }
    sheet_path = (
        "xl/"
        + targets[find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")]
    )
    shared_strings = (
        find_elements("xl/sharedStrings.xml", "si")
        if "xl/sharedStrings.xml" in archive.namelist()
        else []
    )
    grid = {}
    for cell in (cell for cell in find_elements(sheet_path, "c") if cell.childNodes):
        column, row_number = re.fullmatch(
            r"([A-Z]+)(\d+)", cell.getAttribute("r")
        ).groups()
        cell_type = cell.getAttribute("t")
        value = (
            get_text(
                shared_strings[int(get_text(cell, "v"))] if cell_type == "s" else cell,
                "t",
            )
            if cell_type
            else float(get_text(cell, "v"))
        )
        grid.setdefault(int(row_number), {})[column] = value

    column_by_header = {header: column for column, header in grid.pop(1).items()}
    columns = [
        column_by_header[header]
        for header in (
            FEEDS[feed].columns if feed == "terminals" else ["date", "passport"]
        )
    ]
    rows = {
        n: [cells.get(column) for column in columns]
        for n, cells in grid.items()
        if set(cells) & set(columns)
    }
    return (
        rows
        if feed == "terminals"
        else {n: [_parse_date(row[0]), row[1]] for n, row in rows.items()}
    )


def _parse_date(value) -> date | None:
    if isinstance(value, float):
        return date(2021, 3, 1) + timedelta(int(value) - 44256)
    return _parse_iso_strict(value, date)


def _parse_iso_strict(text: str | None, target_type):
    try:
        value = target_type.fromisoformat(text or "")
    except ValueError:
        return None
    return value if str(value) == text else None


def _parse_amount(text: str) -> Decimal:
    return Decimal(text.replace(",", ".")).quantize(Decimal("0.01"), ROUND_HALF_UP)


def _is_valid(feed: str, row: list) -> bool:
    if None in row:
        return False
    if feed == "terminals":
        return all(
            len(value) <= max_length
            for value, max_length in zip(row, (20, 20, 50, 255))
        )
    if feed == "passport_blacklist":
        return len(row[1]) <= 15
    return bool(
        len(row) == 7
        and re.fullmatch("-?[0-9]+", row[0])
        and -(2**63) <= int(row[0]) < 2**63
        and _parse_iso_strict(row[1], datetime)
        and re.fullmatch("-?0*[0-9]{1,8}([,.][0-9]+)?", row[2])
        and abs(_parse_amount(row[2])) < 10**8
        and max(map(len, row[3:])) <= 20
    )
