"""A small edge-case dataset for all twelve tables. All numbers, names, keys and malformed strings are synthetic.

Covers nulls, duplicates, ties, groups at the size limit and one above it, hub nodes that are also subjects, and
strings that sort differently in UTF-8 and UTF-16.
"""

from __future__ import annotations

import base64
import json
import random
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from dialweave.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}

PHONE_NUMBERS = [
    f"{prefix}0000{n:04d}" for n, prefix in enumerate([130, 133, 138, 170] * 6)
]
PHONE_NUMBERS += ["138****0000", "1380000000\U0001f600", "1380000000Ａ"]
HUB_CONTACTS = [f"1500001{n:04d}" for n in range(101)]
AT_LIMIT, HUB, LONER, RETIRED, NEWCOMER = (f"1890000000{n}" for n in range(5))
TIMES = [
    None,
    datetime(1970, 1, 1),
    datetime(2024, 1, 31, 23, 59, 59, 999_999),
    datetime(2024, 2, 1),
    datetime(2024, 3, 10, 2, 30),
]
MACS = [
    "0A:1b:2C:3d:4E:5f",
    "0a-1b-2c-3d-4e-5f",
    "0a,1b,2c,3d,4e,5f",
    "00:11:22:33:44:55:66",
]
IDENTITIES = [
    "012003196503230466",
    "01477119620417654X",
    "01477119620417654x",
    "012003196502300004",
    "012003650323046",
]
KEYS = [f"{n:032x}" for n in range(170, 200)] + [
    "ABCDEF",
    "abcdef",
    "",
    "\U0001f600",
    "Ａ",
]
URLS = [
    "",
    "http://sns.pic.example/p",
    "HTTPS://user@biz.pic.example:8080?x=%E5%B2%9A+%FF",
    "sns.pic.example/no/scheme",
    "page.html?tel=13000000000&",
    "http://leak.test/?tel=13000000000&",
    "http://leak.test/?tel=13000000000",
    "http://other.test/%zz/13000000000/",
    "http://other.test/a b",
    MACS[0],
    *(f"http://track.test/?m={mac}" for mac in MACS),
    "http://track.test/%0A?m=" + MACS[0].replace(":", "%3A"),
]


def write_tables(folder: Path, tables: Mapping[str, list[tuple]]) -> str:
    """Write all twelve tables as Parquet. Tables missing from ``tables`` are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[data_type])
            for column, data_type in map(str.split, ddl.split(","))
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(5)
    tables = {
        "call_records": _generate_calls(rng),
        "mobile_visits": _generate_visits(rng),
        "broadband_lines": _numbered(_generate_broadband(rng)),
        "gateway_log": _numbered(_generate_gateway(rng)),
        "subject_lines": _numbered(zip(_generate_subjects(rng))),
        "crm_lines": _numbered(_generate_customers(rng)),
        "pair_lines": _numbered(_generate_pairs(rng)),
        "list_lines": _numbered(_lists(rng)),
        "keyed_puts": _numbered(
            (
                rng.choice(KEYS + KEYS[:1] * 15),
                rng.choice([None, "", f"v{n}"]),
                rng.choice(TIMES[1:]),
            )
            for n in range(200)
        ),
        "request_lines": _numbered(_generate_key_lists(rng)),
        "degree_weights": [
            (idx, {8: 0.0, 9: -1.0}.get(idx, 1 + idx / 7))
            for idx in (-1, *range(12), *range(13, 41), 100, 500)
        ],
        "code_lines": _numbered(_codes()),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _numbered(rows: Iterable[tuple]) -> list[tuple]:
    return [(3 * i - 30, *row) for i, row in enumerate(rows)]


def _encode_base64(text: str) -> str:
    return base64.b64encode(text.encode()).decode()


def _random_referrer(rng: random.Random) -> str:
    query_strings = [f"?uin=a{n}&s=1" for n in range(12)] + [
        "?xuin=%3D",
        "?uin=",
        "?uin=1&uin=&",
        "?UIN=1",
        f"?m={MACS[1]}",
        "%",
    ]
    return rng.choice(
        [
            *map(_encode_base64, query_strings),
            "",
            "###",
            "P3Vpbj0xMg",
            base64.b64encode(b"uin=\xff").decode(),
        ]
    )


def _generate_calls(rng: random.Random) -> list[tuple]:
    months = [202311, 202401, 202402, 202404]
    invalid_numbers = [
        None,
        "",
        "110",
        "15400000000",
        "13000000000 ",
        "１３０００００００００",
    ]
    calls = [
        (
            rng.choice(months),
            rng.choice(PHONE_NUMBERS + invalid_numbers),
            rng.choice(PHONE_NUMBERS + invalid_numbers[:2]),
        )
        for _ in range(420)
    ]
    calls += [
        (months[0], AT_LIMIT, contact)
        for contact in HUB_CONTACTS[:92] + PHONE_NUMBERS[:8]
    ]
    calls += [
        (rng.choice(months), contact, HUB)
        for contact in HUB_CONTACTS[:90] + PHONE_NUMBERS[:11]
    ]
    calls += [(months[0], RETIRED, contact) for contact in PHONE_NUMBERS[:5]] + [
        (months[-1], NEWCOMER, contact) for contact in PHONE_NUMBERS[1:5]
    ]
    calls += [
        (months[1], LONER, LONER),
        (months[1], AT_LIMIT, AT_LIMIT),
        (202403, None, "110"),
    ]

    def add_dial_prefix(number: str | None) -> str | None:
        return number and rng.choice(["", "+86", "17900"]) + number

    rows = [
        (
            rng.randrange(40),
            month,
            add_dial_prefix(caller),
            add_dial_prefix(callee),
            rng.choice(TIMES),
            rng.choice([None, -5, 0, 2**31 - 1]),
        )
        for month, caller, callee in calls + calls[:60]
    ]
    return rows + rows[:20]


def _generate_visits(rng: random.Random) -> list[tuple]:
    hosts = [
        None,
        "",
        "SNS.PIC.EXAMPLE",
        "snsxpic.example",
        " sns.pic.example:80",
        "sns.pic.example",
        "m.biz.pic.example",
    ]
    users = [None, "", "none", *PHONE_NUMBERS]
    visits = [
        (
            user,
            rng.choice(
                [None, "", f"D{users.index(user) // 2}", f"d{users.index(user)}"]
            ),
            rng.choice(hosts),
            rng.choice([None, *URLS]),
            rng.choice([None, _random_referrer(rng), _random_referrer(rng)]),
            rng.choice([None, "", "a=1", MACS[0], f"m={MACS[2]}"]),
        )
        for user in rng.choices(users, k=400)
    ]
    group_size_cases = [
        (user, "full", "full") for user in HUB_CONTACTS[:99] + [AT_LIMIT]
    ] + [(user, "over", "over") for user in HUB_CONTACTS[1:] + PHONE_NUMBERS[:1]]
    group_size_cases += [(HUB, None, f"a{n}") for n in range(101)] + [
        (LONER, None, "own")
    ]
    visits += [
        (user, device, hosts[-1], None, _encode_base64(f"?uin={account}"), None)
        for user, device, account in group_size_cases
    ]
    rows = [
        (rng.randrange(30), rng.choice(TIMES), *visit) for visit in visits + visits[:60]
    ]
    return rows + rows[:20]


def _generate_broadband(rng: random.Random) -> list[tuple]:
    timestamps = [
        "20240229235959",
        "20230229000000",
        "20240101000060",
        "00000101000000",
        "",
        "２０２４0101000000",
    ]
    lines = ["", "|||||", "a|b", "|||| ", 'a|"b|c"|d|e', "xx=13000000000&"]
    for _ in range(300):
        fields = [
            rng.choice(["", "none", "ad1", "ad2", "ad3"]),
            rng.choice(timestamps),
            "10.0.0.1",
            _random_referrer(rng),
            rng.choice(URLS + URLS[1:2] * 8),
        ]
        lines.append("|".join(fields) + rng.choice(["", "", "||", "|extra"]))
    return [
        (rng.choice(["broadband/202401/r-0", "202402/r-0", "r-0"]), line)
        for line in lines + lines[:20]
    ]


def _generate_gateway(rng: random.Random) -> list[tuple]:
    file_names = [
        "gateway.log",
        "2024-06-01",
        "gateway.log.2024-06-01",
        "x2024-06-04y2024-06-09",
        "2024-06-31",
        "2021-06-02",
        "_x.gz",
        ".hidden",
    ]
    bodies = [
        b"",
        b"same",
        b"same",
        b"cr\r",
        b"\xff\x00",
        b"\xef\xbb\xbfmarked",
        "岚".encode(),
        "岚".encode("gbk"),
        b"long" * 500,
    ]
    rows = [("gw 3", "startup.out", "latin", b"\xef\xbb\xbf")]
    for agent, charset in rng.choices([("gw1", "UTF-8"), ("gw2", "GBK")], k=150):
        rows.append((agent, rng.choice(file_names), charset, rng.choice(bodies)))
    return rows


def _generate_subjects(rng: random.Random) -> list[str]:
    lines = [
        "",
        "null",
        "{}",
        '[{"tel":"1"}]',
        '{"tel":"2","caseid":"C"} x',
        "{'tel':'3'}",
        '{"tel":"4","caseid":',
        '{"TEL":"5"}',
    ]
    lines += [
        '{"memo":{"tel":"6"},"caseid":"C"}',
        f'{{"t\\u0065l":{PHONE_NUMBERS[0]},"caseid":7}}',
    ]
    for n, tel in enumerate(
        [
            *PHONE_NUMBERS[::2],
            *PHONE_NUMBERS[:8],
            HUB,
            AT_LIMIT,
            LONER,
            HUB_CONTACTS[0],
            "",
            f" {PHONE_NUMBERS[1]}",
            None,
        ]
    ):
        caseid = None if n % 7 == 3 else f"C{n % 20}"
        lines.append(
            json.dumps(
                {
                    "tel": tel,
                    "caseid": caseid,
                    "guid": rng.choice([None, "G1", "G2", "G3"]),
                    "sfz": rng.choice([None, *IDENTITIES]),
                }
            )
        )
    return lines


def _generate_customers(rng: random.Random) -> list[tuple]:
    lines = ["\N{ZERO WIDTH NO-BREAK SPACE}Ann\t30"] * 8 + [
        "",
        "Ann",
        "Ann\t\t\t",
        "\t1",
        f"Ann\t1\t{PHONE_NUMBERS[3]}\t{IDENTITIES[0]}",
    ]
    for _ in range(150):
        id_number = rng.choice(
            [
                *IDENTITIES,
                "012003196503230467",
                "099999196503230462",
                IDENTITIES[0] + " ",
            ]
        )
        fields = [
            rng.choice(["Ann", "ann", '"Ann', "\xe9", "e\N{COMBINING ACUTE ACCENT}"]),
            "30",
            rng.choice(["", *PHONE_NUMBERS]),
            rng.choice(["0", "0", "1", "00", ""]),
        ]
        lines.append(
            "\t".join([*fields, "20200101", *["extra"] * rng.randrange(3), id_number])
            + rng.choice(["", "\t\t"])
        )
    return [
        (rng.choice(["crm/a/r-0", "crm/a/r-1", "crm/B/r-0"]), line)
        for line in lines + lines[-10:]
    ]


def _random_count(rng: random.Random) -> str:
    return rng.choice(
        [
            "1",
            "2",
            "2",
            "010",
            "0",
            "999999999",
            "999999999",
            "1000000000",
            "-1",
            "x",
            "",
        ]
    )


def _generate_pairs(rng: random.Random) -> list[tuple]:
    paths = [
        "pairs/calls/202311/r-0",
        "pairs/calls/202311/r-1",
        "pairs/calls/202312/r-0",
        "pairs/devices/202311/r-0",
    ]
    endpoints = ["", "none", "D3", *PHONE_NUMBERS[:3], *PHONE_NUMBERS[-2:]]
    lines = [
        "\t".join(
            [
                *rng.choices(endpoints, k=2),
                _random_count(rng),
                _random_count(rng),
                "extra",
            ][: rng.choice([0, 2, 3, 3, 4, 4, 5])]
        )
        for _ in range(600)
    ]
    rows = [(rng.choice(paths), line) for line in lines]
    for owner, size in ((AT_LIMIT, 100), (HUB, 101)):
        rows += [
            (
                paths[n % 2],
                f"{owner}\t{HUB_CONTACTS[n % 60]}\t{_random_count(rng) or 'x'}",
            )
            for n in range(size)
        ]
    return rows


def _lists(rng: random.Random) -> list[tuple]:
    paths = ["lists/9/r-0", "lists/10/r-0", "lists/010/r-0", "lists/redo/r-0", "r-0"]
    rows = [
        (paths[0], line)
        for line in [
            "",
            PHONE_NUMBERS[0],
            f"{PHONE_NUMBERS[0]}\t\t",
            f"{PHONE_NUMBERS[2]}\t\textra",
            "\t:1|",
        ]
    ]
    for _ in range(160):
        members = rng.choices([*PHONE_NUMBERS, HUB, AT_LIMIT, ""], k=rng.randrange(8))
        entries = [
            member
            + rng.choice(
                ["", ":1:x", f":{_random_count(rng)}", f":{_random_count(rng)}"]
            )
            for member in members
        ]
        rows.append(
            (
                rng.choice(paths),
                f"{rng.choice(PHONE_NUMBERS)}\t{'|'.join(entries)}"
                + rng.choice(["", "|", "|\textra"]),
            )
        )
    for owner, size in ((AT_LIMIT, 100), (HUB, 101)):
        rows += [
            (
                paths[0],
                f"{owner}\t"
                + "".join(f"{member}:1|" for member in HUB_CONTACTS[:size]),
            )
        ] * 2
        rows += [
            ("lists/8/r-0", f"{HUB_CONTACTS[n % 60]}\t{owner}:{_random_count(rng)}|")
            for n in range(size)
        ]
    return rows


def _generate_key_lists(rng: random.Random) -> list[tuple]:
    keys = rng.choices([*KEYS, "unknown"], k=40)
    rows = [
        (
            "digests",
            rng.choice(["{}", " {}\t", "\x01{}"]).format(
                rng.choice([key, key.upper()])
            ),
        )
        for key in keys
    ]
    rows += [
        ("tagged", rng.choice([f"T{n}\t{key}", f"\t{key}", f"T{n}\t{key} \tx", key]))
        for n, key in enumerate(keys)
    ]
    rows += [("scan", key + rng.choice(["", "\tnote", " "])) for key in keys]
    return rows + [
        ("macs", line)
        for line in [MACS[0], MACS[0], MACS[2], f" {MACS[1]}", "11:22:33:44:55:66", ""]
    ]


def _codes() -> list[tuple]:
    files = {
        "areas.txt": ["code", " 012003\t", "012003001", "014771", "01234"],
        "segments.tsv": [
            "Aby\t1300000",
            "Bby\t1330000\tx",
            " Cby\t1380000",
            "Dby",
            "Eby\t170000",
            "\t1500001",
        ],
        "segments.csv": [
            '"city","segment"',
            '"Fby","1300000"',
            '"unknown",1890000',
            '"G,by","1700000"',
        ],
        "other.txt": ["099999"],
    }
    return [(name, line) for name, lines in files.items() for line in lines]
