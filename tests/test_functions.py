"""Tests for the scalar column functions on handwritten inputs. The malformed strings are synthetic."""

import base64
import hashlib
import random
import re
from datetime import date, datetime
from urllib.parse import unquote_plus

import pytest
from pyspark.sql.functions import col, lit, size

from dialweave.functions import (
    charsets,
    digests,
    hardware,
    identity,
    lists,
    phones,
    text,
    times,
    web,
)


@pytest.fixture
def check(spark):
    """Assert that a column function maps each key of ``cases`` to its value."""

    def assert_cases(column_fn, cases, data_type="string"):
        df = spark.createDataFrame(
            [(value,) for value in cases], f"value {data_type}"
        ).coalesce(1)
        assert (
            dict(
                zip(
                    cases,
                    (row[0] for row in df.select(column_fn(col("value"))).collect()),
                )
            )
            == cases
        )

    return assert_cases


def test_split_fields_drops_only_trailing_empty_fields(check):
    check(
        text.split_fields,
        {
            "a\t\tb\t\t": ["a", "", "b"],
            "\ta": ["", "a"],
            "": [],
            "\t\t": [],
            " ": [" "],
        },
    )


@pytest.mark.parametrize(
    ("delimiter", "line"),
    [(r"\|", "a||b||"), ("[,;]", "a,;b;,"), ("::", "a::::b::::"), (r"\t", "a\t\tb\t")],
)
def test_delimiters_are_regular_expressions(check, delimiter, line):
    check(
        lambda value: text.split_fields(value, delimiter),
        {line: ["a", "", "b"], "": []},
    )


def test_parse_count_requires_one_to_nine_ascii_digits(check):
    invalid = dict.fromkeys(
        ["", "-1", "+1", " 1", "1\n", "1.0", "1e3", "１２", "1234567890", None]
    )
    check(text.parse_count, {"0": 0, "007": 7, "999999999": 999_999_999, **invalid})


def test_extracts_folder_and_parent_name_from_path(check):
    check(text.folder_of, {"a/b/c": "a/b", "c": "", "/c": "", "a/": "a"})
    check(text.parent_name_of, {"a/b/c": "b", "b/c": "b", "c": None, "/c": ""})


def test_padding_and_blank_values(check):
    check(
        text.strip_padding, {"\x00\t a b\r\x1f": "a b", "　a\xa0": "　a\xa0", " ": ""}
    )
    check(
        text.is_known_user,
        {"a": True, "None": True, " ": True, "none": False, "": False, None: False},
    )
    check(lambda value: text.zero_pad(value, 3), {7: "007", 1234: "1234"}, "int")


def test_date_and_timestamp_parsers_return_null_for_invalid_values(check):
    invalid = [
        "20230229000000",
        "20240101240000",
        "20240101235960",
        "00000101000000",
        "2024010100000",
        "",
    ]
    check(
        times.compact_timestamp,
        {"20240229235959": datetime(2024, 2, 29, 23, 59, 59), **dict.fromkeys(invalid)},
    )
    check(
        times.iso_date,
        {"2024-06-30": date(2024, 6, 30), "2024-06-31": None, "2024-6-3": None},
    )
    check(
        times.log_timestamp,
        {"2024-01-02 03:04:05.5": datetime(2024, 1, 2, 3, 4, 5, 500000), "x-y": None},
    )


def test_date_range_is_inclusive_and_handles_reversed_bounds(check):
    start = lit(date(2024, 2, 28))
    check(
        lambda end: size(times.date_range(start, end)),
        {date(2024, 3, 1): 3, date(2024, 1, 1): 1},
        "date",
    )


def test_mobile_number_validation_uses_the_last_eleven_characters(check):
    valid = [
        "13000000000",
        "+8613000000000",
        "1790018900000000",
        "138****0000",
        " 17000000000",
    ]
    invalid = [
        "1300000000",
        "13000000000 ",
        "15400000000",
        "17100000000",
        "１３０００００００００",
        "",
    ]
    check(
        lambda value: phones.is_mobile(phones.strip_dial_prefix(value)),
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_every_mobile_prefix_maps_to_one_carrier(check):
    expected_prefixes = [
        *range(130, 140),
        *range(150, 154),
        *range(155, 160),
        170,
        *range(176, 179),
        *range(180, 190),
    ]
    assert phones.MOBILE_PREFIXES == [str(prefix) for prefix in expected_prefixes]
    check(
        phones.carrier_of,
        {"1330": "a", "1760": "b", "1780": "c", "1700": "other", "1540": None},
    )


def test_exposes_number_requires_a_boundary_on_both_sides(check):
    non_matches = [
        "=13000000000&",
        "a=13000000000",
        "a=130000000001&",
        "a=23000000000&",
        "a913000000000&",
    ]
    check(
        phones.exposes_number,
        {
            "a=13000000000&": True,
            "\n=13000000000\n": True,
            **dict.fromkeys(non_matches, False),
        },
    )


def test_base64_decoding_requires_padding_and_valid_utf8(check):
    invalid = [
        "YQ",
        "YQ=",
        "Y===",
        "YQ==YQ==",
        "YW Jj",
        "###",
        "YWJj\n",
        base64.b64encode(b"\xff").decode(),
        None,
    ]
    check(
        web.base64_text, {"": "", "YQ==": "a", "5bKa": "岚", **dict.fromkeys(invalid)}
    )


def test_percent_decoding(check):
    invalid = dict.fromkeys(["%", "%2", "%zz", "%+1", "%-0", "%１２", None])
    check(
        web.percent_decode,
        {
            "": "",
            "a+b%2Bc": "a b+c",
            "%2541": "%41",
            "%e5%B2%9a": "岚",
            "%FFa": "�a",
            **invalid,
        },
    )


def test_percent_decoding_matches_the_standard_library(check):
    tokens = ["a", "+", "岚", "%41", "%C3", "%A9", "%E5", "%B2", "%F0", "%9F", "%FF"]
    rng = random.Random(1)
    samples = ["".join(rng.choices(tokens, k=6)) for _ in range(500)]
    check(web.percent_decode, {value: unquote_plus(value) for value in samples})


def test_extracts_host_from_url(check):
    check(
        web.split_host,
        {
            "http://a.test:80/p": "a.test:80",
            "a.test/p/q/r": "q",
            "a.test/p": None,
            "http://": "",
        },
    )
    valid_urls = [
        "HTTPS://A.test/x",
        "A.test",
        "A.test?q=/",
        "A.test#f",
        "http://u:p@A.test:8080/a@b",
        "A.test:/",
    ]
    invalid_urls = [
        "index.HTML",
        "http://a.htm:80/",
        "http://a_b.test/",
        "http://a.test/a b",
        "a.test/%z",
        "a.test:x",
        "",
        None,
    ]
    check(
        web.parsed_host,
        dict.fromkeys(valid_urls, "A.test") | dict.fromkeys(invalid_urls, ""),
    )


def test_extracts_query_parameter_value(check):
    missing = dict.fromkeys(["?uin=", "?uin=&a=1", "?uin=1&xuin=&", "?UIN=1", None])
    check(
        lambda url: web.parameter_value(url, "uin"),
        {"?xuin=1&uin=2": "1", "?uin=a%3D#b": "a%3D#b", **missing},
    )


def test_extracts_and_normalizes_the_last_mac_address(check):
    check(
        hardware.last_mac,
        {
            "=AA:bb-CC:dd-EE:ff": "AA:bb-CC:dd-EE:ff",
            "aa:bb:cc:dd:ee:ff": None,
            "00:11:22:33:44:55:66": "11:22:33:44:55:66",
            "=00:11:22:33:44:55\n66:77:88:99:aa:bb": "66:77:88:99:aa:bb",
            "=00,11,22,33,44,55": None,
        },
    )
    check(hardware.canonical_mac, {"AA:bb-C0,dd-EE:ff": "aabbc0ddeeff"})


def test_mac_detection_matches_brute_force_search(check):
    rng = random.Random(2)
    mac_pattern = re.compile("([0-9a-fA-F]{2}[:,-]){5}[0-9a-fA-F]{2}")
    samples = [
        "".join(rng.choices(["0a:", "B1-", "c2,", "f", "\n"], [5, 5, 5, 1, 1], k=8))
        for _ in range(300)
    ]
    matches = {
        value: [
            match[0]
            for pos in range(1, len(value))
            if (match := mac_pattern.match(value, pos))
        ]
        for value in samples
    }
    separators = hardware.TRACKER_SEPARATORS
    check(
        lambda value: hardware.last_mac(value, separators),
        {value: macs[-1] if macs else None for value, macs in matches.items()},
    )
    check(
        lambda value: hardware.has_mac(value, separators),
        {value: bool(macs) for value, macs in matches.items()},
    )


def test_parses_list_entries(check):
    check(lists.split_entries, {"a:1||a:2|b": ["a:1", "a:2", "b"], "|": [], None: []})
    check(lists.entry_count_text, {"a:1:x": "1", "a:": "", "a": None})


def test_check_characters_satisfy_the_checksum(check):
    def compute_check_character(digits):
        remainder = 0
        for digit in digits:
            remainder = (remainder + int(digit)) * 2 % 11
        return "0123456789X"[(1 - remainder) % 11]

    rng = random.Random(3)
    keys = [f"{rng.randrange(10**16):017d}" for _ in range(100)]
    check(
        identity.expected_check,
        {key: compute_check_character(key) for key in keys}
        | {"0" * 16: None, "0" * 16 + "x0": None},
    )


@pytest.mark.parametrize("algorithm", digests.ALGORITHMS)
def test_salted_digest_hashes_salt_and_value(check, algorithm):
    expected = hashlib.new(algorithm, "salt: 岚".encode()).hexdigest()
    expected = expected.upper() if algorithm == "sm3" else expected
    check(
        lambda value: digests.salted_digest(value, algorithm, "salt:"),
        {" 岚": expected, "": None, None: None},
    )


def test_sm3_matches_the_published_test_vector(check):
    expected = "66C7F0F462EEEDD9D1F2D46BDC10E4E24167C4875CF2F7A2297DA02B8F4BA8E0"
    check(lambda value: digests.salted_digest(value, "sm3", "a"), {"bc": expected})


@pytest.mark.parametrize(
    ("errors", "mended"), [("strict", None), ("replace", "a�"), ("ignore", "a")]
)
@pytest.mark.parametrize(
    ("charset", "codec"), [("GBK", "gbk"), ("UTF-8", "utf-8"), ("gbk", "gbk")]
)
def test_charset_decoding(check, charset, codec, errors, mended):
    cases = {
        b"": "",
        b" a ": " a ",
        "岚é".encode(codec): "岚é",
        "漏".encode(codec): "漏",
        b"a\xff": mended,
    }
    check(
        lambda body: charsets.decode_bytes(body, lit(charset), errors), cases, "binary"
    )
