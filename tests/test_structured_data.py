"""Structured data of RFC 5424 lines, against a reader that goes character by character."""

import os
import random

import pytest

from sysvault.operators.parse import structured_data_values
from sysvault.plans.jobs import structured_data_values_job

from . import model
from .compare import assert_same, sort_rows, spark_rows
from .store_model import rows_of

COLUMNS = ["file_path", "line_no", "element", "param", "sd_id", "name", "value"]


def name_at(text, i):
    start = i
    while i < len(text) and text[i] not in ' ="':
        i += 1
    return text[start:i], i


def read_element(text):
    """(ID, [(name, value), ...]) of the text within an element's brackets, or None if it breaks the form."""
    sd_id, i = name_at(text, 0)
    params = []
    while sd_id and i < len(text):
        if text[i] != " ":
            return None
        name, i = name_at(text, i + 1)
        if not name or text[i : i + 2] != '="':
            return None
        i, value = i + 2, ""
        while i < len(text) and text[i] != '"':
            if text[i] == "\\" and text[i + 1 : i + 2] in ('"', "\\", "]"):
                i += 1
            value += text[i]
            i += 1
        if i >= len(text):
            return None
        params.append((name, value))
        i += 1
    return (sd_id, params) if sd_id else None


def expected(lines):
    for path, line_no, line in lines:
        line = model.clean(line)
        if not model.parse5424(line):
            continue
        rest, element = line.split(" ", 6)[6], 0
        end = model.scan_sd(rest)
        i = 0
        while rest[i] == "[" and i < end:
            start = i = i + 1
            while rest[i] != "]":
                i += 2 if rest[i] == "\\" else 1
            element, found = element + 1, read_element(rest[start:i])
            if found:
                sd_id, params = found
                for n, (name, value) in enumerate(params, 1):
                    yield path, line_no, element, n, sd_id, name, value
                if not params:
                    yield path, line_no, element, 0, sd_id, None, None
            i += 1
            if i >= end:
                break


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_whole_tables(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    lines = [(r["file_path"], r["line_no"], r["line"]) for r in rows_of(folder, "log_lines")]
    assert_same(spark_rows(structured_data_values_job(spark, folder), COLUMNS), sort_rows(expected(lines)))


def test_escapes_and_broken_elements(spark):
    """Made-up elements, sound and broken, and random strings of the characters that matter."""
    data = [
        r'[a x="1" y="\"\\\]\n"][b][c x=""]', r'[a  x="1"][b x="2"]', r'[a x=1][b x="2" ][ x="3"][]', r'[a x="1"y="2"][b x="[="]',
        r'[a\] x="\\"]', '[a x="two\nlines"]', '[a x="' + "long " * 20000 + '"]', "-",
    ]
    pick = random.Random(7)
    data += ["[a" + "".join(pick.choice([" ", "=", '"', "\\", "b", ' c="', '"', "][", "é"]) for _ in range(12)) + "]" for _ in range(3000)]
    lines = [("f", i, f"<13>1 - host app - - {sd} text") for i, sd in enumerate(data)]
    actual = structured_data_values(spark.createDataFrame(lines, "file_path string, line_no bigint, line string"))
    wanted = sort_rows(expected(lines))
    assert len(wanted) > 300
    assert_same(spark_rows(actual, COLUMNS), wanted)
