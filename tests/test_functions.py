"""Column expressions against the rules they implement, row by row."""

import ipaddress

import brute
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from netfold.functions import csv, ipv4, names

ACCEPTED = ["a b.csv", "a b 7.csv", "a b xyz.csv", "a  b.csv", "a .csv", "_a b.csv", "a+b c%41.csv"]
REJECTED = ["a.csv", "a b c d.csv", "a b.CSV", "a b.1.csv", "a b.csv.gz", "a%20b.csv", "Combined.csv",
            ".Combined_3.csv", "a b.old.csv", "a b.txt"]


def _one(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_name_acceptance(spark):
    got = _one(spark, ACCEPTED + REJECTED, names.name_accepted)
    assert got == [True] * len(ACCEPTED) + [False] * len(REJECTED)
    assert all(brute.name_accepted(n) for n in ACCEPTED)
    assert not any(brute.name_accepted(n) for n in REJECTED)


def test_environment_labels(spark):
    got = _one(spark, ["a b.csv", "a b 7.csv", "a  b.csv", "a .csv", "a+b c%41.csv", "EU Prod 1.csv"],
               names.environment)
    assert got == ["a b", "a b", "a ", "a ", "a+b c%41", "EU Prod"]


VALID = ["0.0.0.0", "128.0.0.0", "255.255.255.255", "010.1.1.1", "0377.1.1.1", "1.2.3.4 ", "00.1.2.3",
         "1.2.3.4\t", "9.9.9.9"]
INVALID = ["08.1.1.1", "0400.1.1.1", "256.1.1.1", "1.2.3.4.5", "::1", "", " 1.2.3.4", "7", "10.1", "1.2.3",
           "0x7f.0.0.1", "1.2.3.4 x", "１.2.3.4", '"1.2.3.4"', "junk"]


def test_address_validation(spark):
    got = _one(spark, VALID + INVALID, ipv4.is_valid_address)
    assert got == [True] * len(VALID) + [False] * len(INVALID)
    assert [brute.is_valid(v) for v in VALID + INVALID] == got


def test_address_keys(spark):
    got = _one(spark, ["0.0.0.0", "9.9.9.9", "10.10.10.10", "128.0.0.0", "255.255.255.255", "010.1.1.1",
                       "0377.0.0.0", "1.2.3.4 "], ipv4.address_key)
    assert got == [0, 151587081, 168430090, 2147483648, 4294967295, 167837953, 377 * 16777216, 16909060]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 255), st.integers(0, 255), st.integers(0, 255), st.integers(0, 255)),
                min_size=1, max_size=20))
def test_canonical_addresses_agree_with_ipaddress(spark, quads):
    texts = [".".join(map(str, q)) for q in quads]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    rows = df.select(ipv4.is_canonical_address("v"), ipv4.is_valid_address("v"), ipv4.address_key("v")).collect()
    for t, r in zip(texts, rows):
        assert r[0] and r[1]
        assert r[2] == int(ipaddress.IPv4Address(t))


def test_octets(spark):
    df = spark.createDataFrame([("1.2.3",), ("010.1.1.1",), (" 1.2.3.4",), ("junk",), ("1.2.3.4.5",)], "v string")
    got = [tuple(r) for r in df.select(*[ipv4.octet("v", i) for i in range(1, 5)]).collect()]
    assert got == [(1, 2, 3, None), (10, 1, 1, 1), (1, 2, 3, 4), (None, None, None, None), (1, 2, 3, 4)]


def test_address_forms(spark):
    df = spark.createDataFrame([("1.2.3.4",), ("010.1.1.1",), ("1.2.3.4 ",), ("0.0.0.0",)], "v string")
    got = [tuple(r) for r in df.select(ipv4.is_canonical_address("v"), ipv4.has_leading_zero("v"),
                                       ipv4.has_trailing_space("v")).collect()]
    assert got == [(True, False, False), (False, True, False), (False, False, True), (True, False, False)]


def _brute_transition(text, inside):
    """End state of one line via the plain-Python state machine, started in or out of quotes."""
    prefix = '"' if inside else ""
    recs, _ = brute.parse_records([(1, prefix + text), (2, "x")])
    # The line ends open exactly when no record starts at the marker line.
    return all(n != 2 for n, _ in recs)


FIELD_CHARS = st.sampled_from(['"', ",", "a", "b", " ", "é", "1", "."])


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(FIELD_CHARS, max_size=12), min_size=1, max_size=25))
def test_line_transitions_match_state_machine(spark, lines):
    df = spark.createDataFrame([(t,) for t in lines], "v string")
    got = df.select(csv.ends_open_from_outside("v"), csv.ends_open_from_inside("v")).collect()
    for t, (f0, f1) in zip(lines, got):
        assert f0 == _brute_transition(t, False), t
        assert f1 == _brute_transition(t, True), t


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(FIELD_CHARS, max_size=14), min_size=1, max_size=25))
def test_field_split_matches_state_machine(spark, records):
    closed = [r for r in records if not _brute_transition(r, False)]
    if not closed:
        return
    df = spark.createDataFrame([(t,) for t in closed], "v string")
    got = [r[0] for r in df.select(csv.split_record("v")).collect()]
    for t, fields in zip(closed, got):
        want = brute.parse_records([(1, t)])[0][0][1] if t else [""]
        assert fields == want, t


def test_csv_field_quoting(spark):
    got = _one(spark, ["plain", "a,b", 'say "hi"', "x\ny", "é ü"], csv.csv_field)
    assert got == ["plain", '"a,b"', '"say ""hi"""', '"x\ny"', "é ü"]


@pytest.mark.parametrize("line,line_no,want", [("﻿Source IP\r", 1, "Source IP"), ("﻿x", 2, "﻿x"),
                                                ("a\r\r", 3, "a\r"), ("\r", 4, "")])
def test_strip_line(spark, line, line_no, want):
    df = spark.createDataFrame([(line, line_no)], "t string, n int")
    assert df.select(csv.strip_line("t", "n")).first()[0] == want
