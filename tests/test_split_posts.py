"""Recovered posts against a plain reader that goes through each file line by line."""

from __future__ import annotations

import csv
import io
import re

import pyarrow.parquet as pq
import pytest

from replytone.plans.split_posts import recover_split_posts
from replytone.schemas import POST_FIELDS
from replytone.sources.tables import Tables
from tests.conftest import tables


def fields_of(text):
    balanced = '"' + text if text.count('"') % 2 else text
    return re.sub(r'"[^"]*"', "", balanced).count(",") + 1


def is_header(line):
    return fields_of(line) == 36 and next(csv.reader([line]))[3] == "date"


def plain_reader(rows):
    files = {}
    for name, number, line in rows:
        files.setdefault(name, {})[number] = line
    found = []
    for name, lines in files.items():
        for first, line in lines.items():
            if not re.match(r"[0-9]+,[0-9]+,", line) or line.count('"') % 2 == 0:
                continue
            text, last = line, first
            while text.count('"') % 2:
                last += 1
                if last not in lines or re.match(r"[0-9]+,[0-9]+,", lines[last]) or is_header(lines[last]):
                    break
                text += "\n" + lines[last]
            else:
                if fields_of(text) == 36:
                    record = next(csv.reader(io.StringIO(text, newline="")))
                    found.append((name, first, last, *[value or None for value in record]))
    return sorted(found, key=str)


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("chunk_lines", [50_000, 3])
def test_landed_files(spark, scale, chunk_lines):
    rows = [tuple(r.values()) for r in pq.read_table(f"{tables(scale)}/landing_lines.parquet").to_pylist()]
    lines = Tables(spark, tables(scale)).landing_lines
    found = recover_split_posts(lines, chunk_lines)
    assert found.columns == ["file_name", "first_line", "last_line", *POST_FIELDS]
    expected = plain_reader(rows)
    assert expected and sorted(map(tuple, found.collect()), key=str) == expected
    assert all(any("\n" in str(v) for v in row[3:]) for row in expected)


def post(text, fields=36):
    """A made-up record with ``text`` as its quoted eleventh field."""
    return ",".join(["1", "2", *["x"] * 8, f'"{text}"', *["y"] * (fields - 11)]).split("\n")


@pytest.mark.parametrize("chunk_lines", [50_000, 4, 1])
def test_interrupted_and_odd_records(spark, chunk_lines):
    header = ",".join(POST_FIELDS)
    files = {
        "whole": [header, *post("a\n\nb ""\"\" \n c"), *post("one line"), *post("next\npost")],
        "missing line": [post("a\nb\nc")[0], None, *post("a\nb\nc")[1:]],
        "ends": post("a\nb\nc")[:2],
        "interrupted": [post("a\nb")[0], *post("c\nd"), post("e\nf")[0], header, post("e\nf")[1]],
        "closed by a start": [post("a\nb")[0], '3,4,"', *post("z\nz")],
        "fields": [*post("a\nb", 35), *post("a\nb", 37), *post("a,\n,b")],
        "no start": ['broken"', 'line"', *post("a\nb")],
        "long": post("\n".join(f"line {i}" for i in range(30))),
    }
    rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1) if line is not None]
    frame = spark.createDataFrame(rows, "file_name string, line_no bigint, line string").repartition(3)
    expected = plain_reader(rows)
    assert [row[0] for row in expected].count("whole") == 2 and "missing line" not in {row[0] for row in expected}
    assert sorted(map(tuple, recover_split_posts(frame, chunk_lines).collect()), key=str) == expected


def test_no_lines(spark):
    assert recover_split_posts(spark.createDataFrame([], "file_name string, line_no bigint, line string")).count() == 0
