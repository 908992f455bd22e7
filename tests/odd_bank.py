"""Generate a synthetic bank dataset with frequent key collisions and boundary values.

The malformed text and corrupt files are intentional, synthetic test data.
"""

import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from cardwarden.schemas import (
    ACCOUNTS,
    BLACKLIST,
    CARDS,
    CLIENTS,
    TERMINALS,
    TRANSACTIONS,
)
from tests.support import HEADER, make_arrow_table, make_workbook

FEED_DATES = [date(2021, 2, day) for day in range(15, 29) if day != 18]
EXTRACT_DATES = [
    date(2021, 2, 15),
    date(2021, 2, 17),
    date(2021, 2, 22),
    date(2021, 3, 1),
]
FILE_DATES = [date(2021, 3, day) for day in (1, 2, 3, 4)]
EXPIRY_DATES = [None] * 4 + [
    date(2021, 3, 1) + timedelta(days) for days in (-12, -6, -1, 0, 1, 29, 30, 999)
]

EDGE_CASE_TIMESTAMPS = [
    *(
        "",
        "2021-02-30 10:00:00",
        "2021-02-20 24:00:00",
        "2021-02-20 10:00:60",
        "2021-2-20 10:00:00",
    ),
    *(
        "2021-02-20T10:00:00",
        "2021-02-20 10:00:00\n",
        " 2021-02-20 10:00:00",
        "2021-02-20 10:00:00.5",
    ),
    *(
        "2021-03-14 02:30:00",
        "2020-11-01 01:30:00",
        "1969-12-31 23:59:59",
        "1500-03-01 00:00:00",
    ),
    *("9999-12-31 23:59:59", "0001-01-01 00:00:00", "1582-10-10 12:00:00"),
]
EDGE_CASE_AMOUNTS = [
    *(
        "",
        "1,2,3",
        "1e3",
        "+5",
        "5,",
        ",5",
        "5 ",
        "7\n",
        "١٢",
        "100000000",
        "9" * 50,
        "99999999,995",
    ),
    *("99999999,994", "-0,005", "0", "007,5", "12.345"),
]
EDGE_CASE_STRINGS = ["", " ", "x" * 21, "\N{GRINNING FACE}" * 20, 'a;"b"', "it's"]


class _FuzzRandom(random.Random):
    def mostly(self, default, edge_cases, edge_case_rate=0.03):
        return (
            self.choice([None, *edge_cases])
            if self.random() < edge_case_rate
            else default
        )

    def key(self, prefix: str, cardinality: int) -> str:
        """Return a skewed random key, with about a third of the samples on one hot key."""
        return f"{prefix}{0 if self.random() < 1 / 3 else self.randrange(cardinality)}"


def write_edge_case_dataset(output_dir: Path, seed: int = 0) -> None:
    rng = _FuzzRandom(seed)
    transactions = [
        row
        for day_index, day in enumerate(FEED_DATES)
        for row in _generate_transactions(rng, day, 1000 * day_index, bursts=50)
    ]
    rows_by_table = {
        TRANSACTIONS: transactions,
        TERMINALS: _generate_snapshots(rng, FEED_DATES, 40, _generate_terminal),
        BLACKLIST: _generate_snapshots(rng, FEED_DATES, 6, _generate_blacklist_entry),
        CLIENTS: _generate_snapshots(rng, EXTRACT_DATES, 60, _generate_client),
        ACCOUNTS: _generate_snapshots(rng, EXTRACT_DATES, 70, _generate_account),
        CARDS: _generate_snapshots(rng, EXTRACT_DATES, 80, _generate_card),
    }
    tables = {}
    for spec, rows in rows_by_table.items():
        rng.shuffle(rows)
        tables[spec.name] = make_arrow_table(
            spec.source_schema,
            [{**row, "row_id": row_id} for row_id, row in enumerate(rows)],
        )
    tables["fraud_labels"] = make_arrow_table(
        "transaction_id bigint, is_fraud boolean, decided_at timestamp_ntz",
        [
            (
                rng.choice(transactions)["transaction_id"] or 0,
                rng.choice([True, None, *[False] * 6]),
            )
            for _ in range(400)
        ],
    )
    tables["landing_files"] = make_arrow_table(
        "object_key string, uploaded_at timestamp_ntz, file_bytes binary",
        [
            (key, datetime(2021, 3, 14, 2, 30), content)
            for key, content in _generate_landing_files(rng).items()
        ],
    )
    tables["stored_terminal_dim"] = make_arrow_table(
        f"version_id string, {', '.join(f'{column} string' for column in TERMINALS.columns)}, "
        "effective_from timestamp_ntz, effective_to timestamp_ntz, deleted_flg int",
        [_generate_dimension_version(rng, i) for i in range(150)],
    )
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")


def _generate_transactions(
    dice: _FuzzRandom, day: date, first_id: int, bursts: int
) -> list[dict]:
    rows = []
    for _ in range(bursts):
        card, amount = dice.key("c", 85), 900
        event_time = datetime.combine(
            day, time(dice.choice([0, 5, 11, 23]), dice.choice([0, 40, 50]))
        )
        event_time -= timedelta(dice.choice([0] * 8 + [-1, 1, 3, 4]))
        for attempt in range(dice.randint(1, 7)):
            event_time += timedelta(
                seconds=dice.choice(
                    [0, 1, 100, 400, 400, 400, 400, 401, 1200, 1201, 3600]
                )
            )
            amount -= dice.choice([100] * 6 + [0, -50])
            is_resend = dice.random() < 0.08
            transaction_id = (
                dice.randrange(0, first_id + 1, 1000) + dice.randrange(20)
                if is_resend
                else first_id + len(rows)
            )
            is_success = dice.random() < (0.7 if attempt >= 3 else 0.15)
            rows.append(
                {
                    "batch_date": day + timedelta(dice.random() < 0.1),
                    "transaction_id": dice.mostly(transaction_id, [-5, 2**63 - 1]),
                    "transaction_date": dice.mostly(
                        str(event_time), EDGE_CASE_TIMESTAMPS
                    ),
                    "amount": dice.mostly(
                        dice.choice(["{}", "{},00", "{}.0"]).format(amount),
                        EDGE_CASE_AMOUNTS,
                    ),
                    "card_num": dice.mostly(card, [f"{card} ", *EDGE_CASE_STRINGS]),
                    "oper_type": dice.mostly(
                        dice.choice(["PAYMENT", "WITHDRAW", "WITHDRAW", "REFUND"]),
                        EDGE_CASE_STRINGS,
                    ),
                    "oper_result": dice.mostly(
                        "SUCCESS" if is_success else "REJECT",
                        ["success", *EDGE_CASE_STRINGS],
                    ),
                    "terminal": dice.mostly(
                        dice.key("t", 120 if card != "c0" and attempt % 2 else 40),
                        EDGE_CASE_STRINGS,
                    ),
                }
            )
    return rows


def _generate_snapshots(
    dice: _FuzzRandom, batch_dates: list[date], num_keys: int, row_factory
) -> list[dict]:
    """Generate snapshots in which each key switches between three states and may be missing or duplicated."""
    rows = []
    for key in range(num_keys):
        states = [row_factory(dice, key) for _ in range(3)]
        state = states[0]
        for batch_date in batch_dates:
            for _ in range(dice.choice([0, 1, 1, 1, 1, 2])):
                state = dice.choice([state, state, *states])
                rows.append({**state, "batch_date": batch_date})
    return rows


def _generate_terminal(dice: _FuzzRandom, key: int) -> dict:
    return {
        "terminal_id": dice.mostly(f"t{key}", EDGE_CASE_STRINGS),
        "terminal_type": dice.mostly("POS", ["ATM", ""], 0.1),
        "terminal_city": dice.mostly(
            dice.choice(["Город", "Город", "Село"]), ["город", "Город ", ""], 0.2
        ),
        "terminal_address": dice.mostly(
            f"street {key}", ["я" * 255, "я" * 256, "a & <b>"], 0.1
        ),
    }


def _generate_blacklist_entry(dice: _FuzzRandom, key: int) -> dict:
    return {
        "entry_date": dice.mostly(dice.choice(FEED_DATES), [], 0.1),
        "passport": dice.mostly(
            f"p{dice.randrange(60)}", ["", f" p{key}", "p" * 16], 0.2
        ),
    }


def _generate_client(dice: _FuzzRandom, key: int) -> dict:
    return {
        "client_id": dice.mostly(f"k{key}", ["", "k" * 11]),
        "last_name": dice.mostly(
            dice.choice(["Абвгов", "АБВГОВ", "Абгова", "Бвгав"]), EDGE_CASE_STRINGS, 0.1
        ),
        "first_name": dice.mostly("Имя", ["Имяя", ""], 0.2),
        "patronymic": dice.mostly("О", [""], 0.4),
        "date_of_birth": dice.mostly(date(1900, 1, 1), [date(1980, 2, 29)], 0.3),
        "passport_num": dice.mostly(
            f"p{key}", ["", "  ", f"\tp{key + 1}\N{NO-BREAK SPACE}", "p" * 16], 0.15
        ),
        "passport_valid_to": dice.choice(EXPIRY_DATES),
        "phone": dice.mostly(
            f"+{key}", ["", "+crowd", f"+{key + 1}", f"p{key + 2}"], 0.25
        ),
        "update_dt": dice.choice([None, datetime(2021, 3, 14, 2, 30, 0, 5)]),
    }


def _generate_account(dice: _FuzzRandom, key: int) -> dict:
    return {
        "account": dice.mostly(f"a{key}", EDGE_CASE_STRINGS),
        "valid_to": dice.choice(EXPIRY_DATES),
        "client": dice.mostly(f"k{key * 9 // 10}", [dice.key("k", 70), "nobody"], 0.2),
        "create_dt": dice.choice(
            [None, datetime(2021, 3, 14, 2, 30, 0, 5), datetime(2020, 11, 1, 1, 30)]
        ),
    }


def _generate_card(dice: _FuzzRandom, key: int) -> dict:
    padded_card_num = dice.choice(
        ["{}", "{} ", "\N{IDEOGRAPHIC SPACE}{}\r\n" + " " * 20]
    ).format(f"c{key}")
    return {
        "card_num": dice.mostly(padded_card_num, EDGE_CASE_STRINGS, 0.06),
        "account": dice.mostly(f"a{key * 9 // 10}", [dice.key("a", 80), "a0"], 0.2),
    }


def _generate_dimension_version(dice: _FuzzRandom, version_index: int) -> tuple:
    def generate_timestamp() -> datetime | None:
        default = datetime(2021, 2, dice.choice([1, 2, 10, 14, 15, 20])) + timedelta(
            microseconds=dice.randrange(3)
        )
        return dice.mostly(
            default,
            [datetime(2300, 12, 31), datetime(2020, 3, 8, 2, 30, 0, 120000)],
            0.2,
        )

    terminal_values = (
        dice.key("t", 45),
        "POS",
        dice.choice(["Город", "Село"]),
        dice.choice(["street 0", "я" * 256]),
    )
    return (
        f"v{dice.randrange(1000)}-{version_index}",
        *terminal_values,
        generate_timestamp(),
        generate_timestamp(),
        dice.choice([0, 0, 1, 1, 1, 2, None]),
    )


def _generate_landing_files(dice: _FuzzRandom) -> dict[str, bytes]:
    objects = {}
    for branch_index, folder in enumerate(
        ["b", "b-1", "b2", "b3", "b4", "_hidden", "фи ли+ал%20:=[1]", "", ".."]
    ):
        for day_index, day in enumerate(FILE_DATES):
            terminals = [
                _generate_terminal(dice, dice.randrange(40)) for _ in range(12)
            ]
            columns = dice.sample([*TERMINALS.columns, "remark"], 5)
            blacklist_entries = [
                [
                    dice.choice(
                        [44256, 44200.75, "2021-02-20", "44256", "20.02.2021", None]
                    ),
                    _generate_blacklist_entry(dice, 0)["passport"],
                ]
                for _ in range(2)
            ]
            transactions = _generate_transactions(
                dice, day, 1000 * (4 * branch_index + day_index), bursts=8
            )
            objects[f"{folder}/transactions_{day:%d%m%Y}.txt"] = (
                _generate_transaction_file(dice, transactions)
            )
            objects[f"{folder}/terminals_{day:%d%m%Y}.xlsx"] = make_workbook(
                [
                    columns,
                    [],
                    *(
                        [row.get(column, "note") for column in columns]
                        for row in terminals
                    ),
                ],
                day_index % 2 == 0,
            )
            objects[f"{folder}/passport_blacklist_{day:%d%m%Y}.xlsx"] = make_workbook(
                [["date", "passport"], *blacklist_entries]
            )

    valid_content = objects["b/transactions_01032021.txt"]
    del objects["b2/terminals_02032021.xlsx"]
    invalid_keys = [
        "b",
        "b/",
        "b/transactions_31022021.txt",
        "b/old/transactions_01032021.txt",
        "transactions_01032021.txt",
    ]
    return {
        **objects,
        **dict.fromkeys(
            [
                *invalid_keys,
                "b/transactions_01032021.txt.tmp",
                "b/Transactions_01032021.txt",
            ],
            valid_content,
        ),
        f"b/{'копия ' * 30}transactions_01032021.txt": valid_content,
        "b2/transactions_01032021.txt": HEADER.encode(),
        "b2/transactions_03032021.txt": b"",
        "b2/transactions_04032021.txt": f"{HEADER}\n1;2021-03-04 10:00:00;5;c1;PAYMENT;SUCCESS;t1".encode(),
        "b3/terminals_01032021.xlsx": objects["b3/terminals_01032021.xlsx"][:-40],
        "b3/transactions_02032021.txt": valid_content + b"\n\xff\xfe",
        "b4/transactions_02032021.txt": valid_content.replace(b";terminal", b"", 1),
        "b4/passport_blacklist_03032021.xlsx": make_workbook(
            [["day", "passport"], [44256, "p1"]]
        ),
        "only-empty/terminals_01032021.xlsx": b"",
    }


def _generate_transaction_file(dice: _FuzzRandom, transactions: list[dict]) -> bytes:
    def format_csv_field(value) -> str:
        text = "" if value is None else str(value).replace("\n", " ")
        return (
            '"' + text.replace('"', '""') + '"'
            if ";" in text or dice.random() < 0.05
            else text
        )

    csv_lines = [
        ";".join(
            format_csv_field(row[column]) for column in TRANSACTIONS.source_columns
        )
        for row in transactions
    ]
    csv_lines += [
        "",
        " ",
        ";;;;;;",
        "1;2",
        csv_lines[0],
        csv_lines[1] + ";",
        "+" + csv_lines[2],
        "9" * 20 + csv_lines[3],
    ]
    dice.shuffle(csv_lines)
    line_ending = dice.choice(["\n", "\r\n"])
    return (
        line_ending.join([HEADER, *csv_lines]) + dice.choice(["", line_ending])
    ).encode(dice.choice(["utf-8", "utf-8-sig"]))
