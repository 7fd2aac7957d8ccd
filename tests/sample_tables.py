"""Small sample tables that cover edge cases.

All names are fictional, and the malformed payloads and lines are intentional.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import SENT_AT, make_control_row, make_delivery_rows, payload
from waybill.model import CONTROL_STREAM
from waybill.queries.dataset import RUN_TIME, SCHEMAS

MAX, MIN = 2**63 - 1, -(2**63)
EPOCH = datetime(1970, 1, 1)
JANUARY = datetime(2024, 1, 5, 2)
MARCH = datetime(2024, 3, 10, 2, 30)
APRIL = datetime(2024, 4, 9)
EDGE_CASE_KEYS = [
    "",
    " ",
    "a/b",
    "a=b%2F",
    "2024-05-01 ",
    "__HIVE_DEFAULT_PARTITION__",
    "é" * 300,
    "007",
]

TEXT_PAYLOADS = [
    payload(1, "one"),
    payload(1, "one"),
    '{ "value": "one", "id": "1" }',
    payload(1, "z"),
    payload(2, 'a "quote", a \\ and a\nbreak'),
    payload(3, "￿"),
    payload(3, "\U0001f600"),
    payload(MAX, ""),
    payload(MIN, " "),
    payload(MAX + 1, "too large"),
    payload("-007", 12),
    payload(" 8", True),
    payload(9.5, [1, {"a": None}]),
    payload(None, None),
    '{"ID":4,"value":"\\u00e9","more":{"id":5}}',
    '{"\\u0069d":6,"value":"\\"id\\":7,"}',
    '{"id":10,"value":"cut',
    '{"id":11,"value":"x"} and more',
    '{"id":012,"value":"x"}',
    '[{"id":13,"value":"x"}]',
    "{'id':14}",
    "{}",
    "null",
    "",
]
TIME_PAYLOADS = [
    payload("2024-03-10 02:30:00", 5),
    payload("2024-03-10 02:30:00", "5"),
    payload("2024-02-30 00:00:00", -1),
    payload("2024-03-10 24:00:00", MAX),
    payload("2024-03-10T02:30:00", 1.5),
    payload("2024-03-10", None),
    payload(1710037800, "+3"),
    "not json",
]


def _make_valid_delivery(wf_id, key, sent=SENT_AT):
    return make_delivery_rows(
        wf_id,
        {
            ("tb_tmp1", key): [payload(20, f"from {wf_id}"), payload(wf_id, "own")],
            ("tb_tmp2", key): [payload("2024-05-19 08:00:00", wf_id % 100)],
            ("tb_tmp3", key): [payload(30, f"from {wf_id}")],
        },
        sent,
    )


def _make_sent_audit_row(logged_at, packet_id, row_count):
    wf_id, stream, key = packet_id
    _, _, sent, control_json = make_control_row(
        wf_id, stream, key, row_count, sent="2024-01-04 23:00:00"
    )
    return (
        logged_at,
        "GP_OUT",
        stream,
        row_count,
        10 * row_count,
        control_json,
        sent,
        wf_id,
    )


def _loaded(logged_at, packet_id, row_count):
    wf_id, stream, key = packet_id
    return (
        logged_at,
        "CH_IN",
        stream,
        row_count,
        11 * row_count,
        '{"min_len":"1","max_len":"2"}',
        key,
        wf_id,
    )


def _make_person_row(person_id, name, team, salary, gender, age, dep_id):
    return (
        person_id,
        name,
        "d'Orvu ",
        team,
        salary,
        [("gender", gender), ("age", age)],
        dep_id,
    )


_PEOPLE = [
    _make_person_row(1, "Anvel", "Brisa, Norland", 100, "F", "23", 1),
    _make_person_row(1, "Anvel", "Brisa, Norland", 100, "F", "23", 1),
    _make_person_row(1, " Mirsa ", "BRISA,Norland,extra", 100, " F ", " 102 ", 2),
    _make_person_row(2, "anvel", 'Say "hi"\\, Line\nbreak\r\n', 2**31 - 1, "f", "9", 3),
    _make_person_row(MAX, "Torik", "no comma", 1, "M", "n/a", None),
    _make_person_row(MIN, "", ",", -1, "", "1234567890", 99),
    _make_person_row(-3, "a.b`c", "\t, ", None, "a/b", "31\n", 1),
    _make_person_row(None, "country", None, 0, None, "٣٥", 1),
    (None, None, None, None, None, None, None),
    (4, "Torik", None, "Brisa, Norland", None, [], 7),
]
_CSV_LINES = [
    "A,B,C,D",
    "x,y,2024-01-01,1.5",
    "x,y,2024-01-01,1.5",
    '"x","y","2024-01-01","-2e1"',
    ' x,"a, ""b""",2024-02-29,+.5',
    "é,y,2024-01-01,",
    '"",y,,7',
    ",,,",
    "",
    "A,B,C,D",
    "x,y,2024-01-01",
    "x,y,2024-01-01,1,",
    "x,y,2023-02-29,1",
    "x,y,2024-1-1,oops",
    "x,y,2024-01-01, 1",
    "x,y,2024-01-01,NaN",
    "x,y,2024-01-01,1e999",
    "x,y,2024-01-01,1d",
    "#x\\,null,2024-01-01,9223372036854775808",
]
_PET = ("Stel", "Gecko", date(2020, 2, 29), "Mukru")

EDGE_CASE_TABLES = {
    "envelopes": [
        *make_delivery_rows(
            100,
            {
                ("tb_tmp1", "2024-05-01"): TEXT_PAYLOADS,
                ("tb_tmp2", "2024-03-10"): TIME_PAYLOADS,
                ("tb_tmp3", "2024-05-01"): TEXT_PAYLOADS,
                ("tb_tmp4", "2024-05-21"): TEXT_PAYLOADS,
            },
        ),
        *_make_valid_delivery(3, "2024-01-04", sent="2024-05-02 00:00:00"),
        *_make_valid_delivery(101, "2024-05-01", sent="2024-05-21 23:59:59"),
        *_make_valid_delivery(102, "2024-05-19", sent="yesterday"),
        *[
            row
            for n, key in enumerate(EDGE_CASE_KEYS)
            for row in _make_valid_delivery(110 + n, key)
        ],
        make_control_row(101, "tb_tmp1", "2024-05-01", 2),
        (101, CONTROL_STREAM, SENT_AT, '{"wf_name":"tb_tmp1","wf_key":"cut'),
        *_make_valid_delivery(5_000_000_000, "2024-05-19"),
    ],
    "envelopes_held": [
        *_make_valid_delivery(-1, "2024-05-02"),
        *_make_valid_delivery(50, "2024-05-02")[1:],
        *_make_valid_delivery(51, "2024-05-03")[:-1],
        *_make_valid_delivery(52, "2024-05-04") * 2,
        *_make_valid_delivery(53, "2024-05-05"),
        make_control_row(53, "tb_tmp3", "2024-05-05", 9),
        make_control_row(53, "tb_tmp3", "never sent", 0),
        *make_delivery_rows(
            54,
            {("tb_tmp3", "a"): [payload(1, "a")], ("tb_tmp3", "b"): [payload(1, "b")]},
        ),
        *make_delivery_rows(
            55,
            {("TB_TMP1", "k"): [" a,\r\n"], ("tb_tmp1 ", "k"): ['"'], ("", ""): ["\\"]},
        ),
        (56, CONTROL_STREAM, SENT_AT, '{"wf_name":"\\u005fgp_exchange","cnt":"1"}'),
        (57, CONTROL_STREAM, "", ""),
        (1, "tb_tmp2", "2024-01-04", payload("2024-01-04 00:00:00", 1)),
        (2, "tb_tmp3", "", payload(1, "left behind")),
        (4, "tb_tmp3", "k", payload(1, "left behind")),
    ],
    "control_log": [
        *[_make_sent_audit_row(JANUARY, (1, "tb_tmp2", "2024-01-04"), 2)] * 2,
        _make_sent_audit_row(MARCH, (1, "tb_tmp2", "2024-01-04"), 1),
        _make_sent_audit_row(JANUARY, (1, CONTROL_STREAM, "2024-01-04 23:00:00"), 2),
        _loaded(JANUARY, (1, "tb_tmp2", "2024-01-04"), 2),
        _make_sent_audit_row(JANUARY, (2, "tb_tmp3", ""), 1),
        _make_sent_audit_row(APRIL, (3, "tb_tmp3", "2024-01-04"), 5),
        _loaded(datetime(2024, 1, 4, 22, 59, 59, 500), (3, "tb_tmp3", "2024-01-04"), 3),
        _loaded(MARCH, (3, "tb_tmp3", "2024-01-04"), 4),
        _make_sent_audit_row(RUN_TIME + timedelta(days=1), (4, "tb_tmp3", "k"), 2),
        _loaded(APRIL, (7, "tb_tmp3", "gone"), 1),
        (APRIL, "GP_OUT", "tb_tmp1", 3, 0, "broken", "no time", 8),
        (APRIL, "gp_out", "tb_tmp1", 3, 0, "{}", "", 9),
    ],
    "target_latest": [
        *[(JANUARY, 1, "old", "2024-01-04", 1)] * 2,
        (APRIL, 1, "later time, older delivery", "2024-01-04", 0),
        (JANUARY, 3, "ahead of the batch", "k", MAX),
        (JANUARY, 40, "a", "k", 2),
        (JANUARY, 40, "B", "k", 2),
        (APRIL, 40, "a", "k", 3),
        (MARCH, 41, "then", "", 2),
        (APRIL, 41, "now", "", 2),
        (APRIL, 101, "own", "k", 2),
    ],
    "target_daily": [
        *[(JANUARY, datetime(2024, 1, 4), 900, "2024-01-04", 1)] * 2,
        (MARCH, MARCH, -5, "2024-03-10", 200),
        (APRIL, EPOCH, 0, "", 2),
        (APRIL, datetime(2024, 5, 1), 3, "2024-05-01", 101),
        (APRIL, datetime(2024, 4, 23), -10, "A/B", 2),
        (APRIL, datetime(2024, 4, 30, 23, 59, 59), 12, "7", 2),
    ],
    "target_keyed": [
        *[(JANUARY, 1, "twice", "2024-01-03", 2)] * 2,
        (JANUARY, 0, "", "2024-01-04", 3),
        (JANUARY, 5, "other key, same delivery", "x", 3),
        (MARCH, 2, 'tab\t "quote" \\ / é', "", 4),
        (RUN_TIME, 3, "from this run already", "untouched", 6),
        (RUN_TIME + timedelta(seconds=1), 3, "from the future", "y", 0),
    ],
    "staff": _PEOPLE,
    "staff_intake": [
        *_PEOPLE[1:],
        _make_person_row(5, "Mirsa", "Klev, Sudia", 5, "F", "31", 2),
    ],
    "depts": [(1, "Stores"), (1, None), (None, "Nowhere"), (2, "Post")],
    "measure_lines": [
        *[("b.csv", number, line) for number, line in enumerate(_CSV_LINES, 1)],
        *[
            ("B /é.csv", number * 5_000 + 1, line)
            for number, line in enumerate(_CSV_LINES[:6])
        ],
        *[
            ("", 1, "x,y,2024-01-01,1"),
            ("", MAX, "1,2,,4"),
            ("only header", 1, "A,B,C,D"),
        ],
    ],
    "pets": [
        (MIN, "", "Ferret", date(2015, 1, 1), "x' OR '1'='1"),
        (2, "Zu d'Orvu", "Newt", date(2022, 12, 31), "é "),
        (3, "é" * 40_000, "ferret", date(1500, 3, 1), ""),
        (50, *_PET),
        (MAX, *_PET),
    ],
    "pet_feed": [
        *[(1, *_PET)] * 2,
        (2, "", *_PET[1:]),
        (4, *_PET),
        (4, None, *_PET[1:]),
        (60, *_PET),
        (60, "Stel ", *_PET[1:]),
        (None, *_PET),
    ],
    "events": [
        *[(0, MARCH, "click", 1.5, '{"k": "é"}')] * 2,
        (2**32 - 1, datetime(2024, 4, 10), "click", float("nan"), ""),
        (2**32, MARCH, 'a "b"', 1.0, "{}"),
        (-1, MARCH, "", 1.0, "{}"),
        (3, None, "view", float("-inf"), "{}"),
        (4, MARCH, None, 0.0, "{}"),
        (5, MARCH, CONTROL_STREAM, None, "{}"),
        (6, APRIL, "view", 1.0, None),
    ],
}
# All rows arrive before the first of two nightly runs, except one row and the last delivery.
EDGE_CASE_TABLES["envelope_arrivals"] = [
    (
        *row,
        datetime(2024, 6, 6, 2 if row[0] == 5_000_000_000 or row[3] == "null" else 1),
    )
    for row in EDGE_CASE_TABLES["envelopes"]
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "map<string,string>": pa.map_(pa.string(), pa.string()),
}


def write(output_dir, tables):
    """Write each table in ``SCHEMAS`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, ddl in SCHEMAS.items():
        columns = [column.split() for column in ddl.replace("`", "").split(", ")]
        schema = pa.schema(
            (column, _ARROW_TYPES[data_type]) for column, data_type in columns
        )
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
