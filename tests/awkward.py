"""Copies of the small test tables, extended with synthetic edge-case rows."""

import datetime as dt
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from stayline import schemas
from tests.support import INF, NAN

HEADER = ",".join(schemas.USER_LOGS)
QUOTED_KEY = ' o\'d,d "key" ${x}\\ é'
EDGE_CASE_KEYS = ("", QUOTED_KEY, "blank", "Blank")

_PROFILES = [
    ("", 10, 100, "", 9, 20160229),
    (QUOTED_KEY, 3, 101, "female ", 11, 20150229),
    ("blank", None, None, None, None, None),
    ("Blank", 9, -7000, "Ünknown", 3, 99999999),
    ("profile only", 1, 1, "others", 7, 201703),
]
_LABELS = [
    *((key, index % 2) for index, key in enumerate(EDGE_CASE_KEYS)),
    ("label only", 1),
]
_TRANSACTIONS = [
    ("", 1, 0, 0, 0, 1, 20170301, 20170331, 0),
    ("", 1, 0, 0, 50, 1, 20170302, 20171230, 0),
    ("", 2, 0, 0, -50, 1, 20170330, 20171231, 0),
    (QUOTED_KEY, 99, 30, 100, 150, 0, 20170331, 19700101, 1),
    (QUOTED_KEY, 99, 31, 150, 100, 0, 20170130, 20170301, 0),
    ("blank", *[None] * 8),
    ("Blank", 1, 7, 35, 35, 0, 20170229, 0, 0),
    ("profile only", 1, 30, 99, 99, 1, 20170315, 20170414, 0),
    ("label only", 1, 30, 99, 99, 1, 20170315, 20170414, 0),
    (None, 1, 30, 99, 99, 1, 20170315, 20170414, 0),
] * 2
_LOGS = [
    ("", 20170301, 0, 0, 0, 0, 0, 0, 0.0),
    ("", 20170315, -1, 1, 2, 3, 4, 5, INF),
    (QUOTED_KEY, 20170331, 1, 1, 1, 1, 1, 1, -INF),
    (QUOTED_KEY, 20170332, 1, 1, 1, 1, 1, 70000, 0.25),
    ("blank", *[None] * 8),
    ("Blank", -1, 2, 2, 2, 2, 2, 2, NAN),
    ("profile only", 20170315, 2, 2, 2, 2, 2, 2, 60.0),
    (None, 20170315, 3, 3, 3, 3, 3, 3, -5.0),
] * 2
_NOON = dt.datetime(2016, 12, 1, 12)
_MODEL_RESPONSES = [
    (None, "one class", _NOON, "0 - no churn", 0.25, 0),
    (None, "one class", _NOON, "00", 0.5, 0),
    ("a", "always wrong", _NOON, " 1 - churn - again", -3e200, 0),
    ("a", "unreadable", _NOON, "1\n", INF, 1),
    ("a", "unreadable", _NOON, "1234567890", NAN, 1),
    ("a", "unreadable", _NOON, "\N{ARABIC-INDIC DIGIT ONE}", None, 1),
    ("a", "unlabelled", _NOON, "1", 0.5, 2),
]
_FILES = {
    "blank.csv": ["\N{BOM}\r", "", "\r\r"],
    "late.csv": [
        "",
        HEADER,
        '" a ",20170301,+1,-2,1.0,"1,0",9223372036854775808,,1e999',
        '"b""c",20170229',
        " ",
    ],
    "quoted header.csv": [
        ",".join(f'"{name}"' for name in schemas.USER_LOGS),
        '"",20170301,1,1,1,1,1,1,.5e1',
    ],
    "long header.csv": [
        HEADER + ",extra",
        "a,1",
        "a,1,2,3,4,5,6,7,8,9",
        "a,1,2,3,4,5,6,7,NaN,9,10",
    ],
    "long record.csv": [
        HEADER,
        "a,20170301,1,1,1,1,1,1,1,",
        "a,20170301,1,1,1,1,1, 1,1",
    ],
    "long field.csv": [HEADER, '"' + "x," * 20000 + '",20170301,1,1,1,1,1,1,1\r'],
}
_UPLOADS = [
    {"row_id": -1, "upload_id": -1},
    {
        "row_id": -2,
        "upload_id": -2,
        "is_churn": 1,
        "bd": 0.1,
        "num_25": INF,
        "last_login": " 20170206 ",
    },
    {
        "row_id": -3,
        "upload_id": -2,
        "is_churn": 0,
        "bd": 0.1,
        "num_25": NAN,
        "last_login": "2017-02-30",
    },
    {
        "row_id": -4,
        "upload_id": -2,
        "is_churn": 2,
        "bd": 0.1,
        "last_login": "2017-02-06 25:00:00",
    },
    {
        "row_id": -5,
        "upload_id": -2,
        "last_login": "2017-2-6",
        "transaction_date_min": "2017-02-06T10:00:00",
    },
]

_ROWS_BY_TABLE = {
    "members_profile": _PROFILES,
    "churn_logs": _LABELS,
    "transactions_logs": _TRANSACTIONS,
    "user_logs": _LOGS,
    "model_replies": _MODEL_RESPONSES,
    "csv_lines": [
        (name, line_number, line)
        for name, lines in _FILES.items()
        for line_number, line in enumerate(lines, 1)
    ],
    "unseen_uploads": [[row.get(name) for name in schemas.UPLOADS] for row in _UPLOADS],
}


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    """Write each table's original and edge-case rows as two Parquet files so scans have multiple partitions."""
    for name, schema in schemas.TABLES.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        edge_case_rows = [
            dict(zip(schema, row, strict=True))
            for row in _ROWS_BY_TABLE[name.removesuffix("_new")]
        ]
        table_dir = target_dir / f"{name}.parquet"
        table_dir.mkdir()
        pq.write_table(table, table_dir / "usual.parquet")
        pq.write_table(
            pa.Table.from_pylist(edge_case_rows, table.schema),
            table_dir / "awkward.parquet",
        )
