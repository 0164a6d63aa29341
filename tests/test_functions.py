"""Tests for parsing, keys and date arithmetic. The malformed inputs are synthetic."""

import hashlib
import re
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from fleetmart.functions import dates, keys, parsing, records


def apply_conversion(spark, convert, texts) -> list:
    df = spark.createDataFrame(pa.table({"text": pa.array(texts, pa.string())}))
    return df.select(convert(col("text"))).toArrow().column(0).to_pylist()


def as_measure(text):
    return parsing.parse_decimal(text, "decimal(38,6)")


def reference_parse_measure(text: str) -> Decimal | None:
    if not re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text):
        return None
    value = Decimal(text.strip()).quantize(
        Decimal("0.000001"), ROUND_HALF_UP, Context(prec=20_000)
    )
    return value if value.copy_abs() < 10**32 else None


DECIMAL_CASES = {
    " +1.5e3 ": Decimal(1500),
    "12.3456785": Decimal("12.345679"),
    "-0.0000005": Decimal("-0.000001"),
    "5.": Decimal(5),
    ".5": Decimal("0.5"),
    "9" * 32: Decimal("9" * 32),
    "0" * 60 + "1": Decimal(1),
    "0e999": Decimal(0),
    "1e-999999999": Decimal(0),
    **dict.fromkeys(
        [
            "9" * 33,
            "9" * 32 + ".9999995",
            "1e999999999",
            "NaN",
            "inf",
            "1,024",
            "0x1F",
            "1d",
            "",
            " ",
            ".",
            None,
        ]
    ),
    **dict.fromkeys(["\t1", "1\n", "1 2", "１２", "٣", "1e", "--1"]),
}
INTEGER_CASES = {
    "12.7": 13,
    "-2.5": -3,
    "0.4": 0,
    "1e2": 100,
    str(2**63 - 1): 2**63 - 1,
    str(2**63): None,
    "sn-4": None,
}
DATE_CASES = {
    "20200229": date(2020, 2, 29),
    "00010101": date(1, 1, 1),
    **dict.fromkeys(
        [
            "20190229",
            "20191301",
            "2019011",
            "201901011",
            "2019-01-01",
            " 20190101",
            "20190101\n",
            "00000101",
            None,
        ]
    ),
}
TIMESTAMP_CASES = {
    "2019-03-10": datetime(2019, 3, 10),
    " 2019-03-10T02:30 ": datetime(2019, 3, 10, 2, 30),
    "2019-03-10 02:30:05.25": datetime(2019, 3, 10, 2, 30, 5, 250000),
    **dict.fromkeys(
        [
            "2019-02-29",
            "2019-3-1",
            "2019-03-10 24:00",
            "2019-03-10 02",
            "2019-03-10 02:30:60",
            "today",
        ]
    ),
    **dict.fromkeys(
        ["2019-03-10 02:30:05Z", "2019-03-10 02:30:05.1234567", "2019-03-10 02:30:05."]
    ),
}
CODE_CASES = {" mc1 ": "mc1", "MC1\xa0": "MC1\xa0", "\tMC1": "\tMC1", "  ": None}
DOUBLE_CASES = {
    " 7.25 ": 7.25,
    "1e3": 1000.0,
    "12,50": None,
    "NaN": None,
    "1e999": None,
    "1f": None,
}


@pytest.mark.parametrize(
    ("convert", "cases"),
    [
        (as_measure, DECIMAL_CASES),
        (parsing.parse_whole_number, INTEGER_CASES),
        (parsing.parse_double, DOUBLE_CASES),
        (parsing.parse_compact_date, DATE_CASES),
        (parsing.parse_clock_time, TIMESTAMP_CASES),
        (parsing.parse_code, CODE_CASES),
    ],
)
def test_parsers_return_typed_value_or_null(spark, convert, cases):
    assert dict(zip(cases, apply_conversion(spark, convert, list(cases)))) == cases


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.from_regex(
            r" ?[+-]?[0-9]{0,34}\.?[0-9]{0,9}([eE][+-]?[0-9]{1,2})? ?", fullmatch=True
        )
        | st.text("0123456789+-.eE ,x\n", max_size=6),
        min_size=30,
    )
)
def test_decimal_parsing_matches_reference(spark, texts):
    assert apply_conversion(spark, as_measure, texts) == [
        reference_parse_measure(text) for text in texts
    ]


def test_hash_key_is_null_if_any_input_is_null(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (7, 'MC1'), (NULL, 'MC1'), (7, NULL) AS t(id, model)"
    )
    assert [row[0] for row in df.select(keys.hash_key("id", "model")).collect()] == [
        hashlib.sha256(b"7|MC1").hexdigest(),
        None,
        None,
    ]


@pytest.mark.parametrize("digest", [records.checksum, records.fingerprint])
def test_digests_distinguish_null_from_zero_and_by_position(spark, digest):
    df = spark.sql(
        "SELECT * FROM VALUES (1, NULL), (NULL, 1), (1, 0), (NULL, NULL) AS t(a, b)"
    )
    assert df.select(digest(["a", "b"])).distinct().count() == 4


def test_time_arithmetic_ignores_session_time_zone(spark):
    session = spark.newSession()
    # Daylight saving time starts in this zone on 2025-03-09, so clocks skip from 02:00 to 03:00.
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    result = session.sql(
        "SELECT TIMESTAMP_NTZ '2025-03-08 23:59:59.9' AS a, TIMESTAMP_NTZ '2025-03-09 02:30:00.1' AS b"
    ).select(
        dates.minutes_between("a", "b"),
        dates.format_hour("b"),
        keys.time_key("b"),
        keys.date_key("a"),
        dates.utc_date(lit(datetime(2025, 3, 9, 1, tzinfo=UTC))),
    )
    assert tuple(result.first()) == (
        151,
        "2025-03-09 02:00:00",
        23000,
        20250308,
        date(2025, 3, 9),
    )


def test_date_key_round_trips(spark):
    texts = [
        "2024-02-29",
        "2025-12-31",
        "0001-01-01",
        "-0044-03-15",
        "+12345-06-07",
        None,
    ]
    assert (
        apply_conversion(
            spark,
            lambda text: keys.date_from_key(keys.date_key(text)).cast("string"),
            texts,
        )
        == texts
    )
