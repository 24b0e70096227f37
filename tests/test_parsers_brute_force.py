"""The CSV field splitter and the sales time rule against plain-Python versions,
on randomly generated (made-up) inputs."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random
import re

from pyspark.sql import functions as F

from tillroll.functions.csvfields import csv_fields
from tillroll.functions.timeparse import parse_sales_time

_ALPHABET = ['a', 'b', 'Z', '1', ' ', ',', '"', '""', 'é', '-', '.']


def _random_field(rng):
    return "".join(rng.choice(_ALPHABET) for _ in range(rng.randint(0, 6)))


def test_csv_split_matches_python_csv(spark):
    rng = random.Random(17)
    lines, expected = [], []
    for _ in range(2000):
        fields = [_random_field(rng) for _ in range(rng.randint(1, 9))]
        out = io.StringIO()
        csv.writer(out, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]), lineterminator="").writerow(fields)
        line = out.getvalue()
        parsed = next(csv.reader([line])) if line else []
        if line == "" or line == '""':
            continue
        lines.append(line)
        expected.append([f if f != "" else None for f in parsed])
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r["i"]: list(r["f"]) for r in df.select("i", csv_fields(F.col("line")).alias("f")).collect()}
    for i, want in enumerate(expected):
        assert got[i] == want, lines[i]


_FORM = re.compile(r"^(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}):(\d{2}):(\d{2})(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?)?$")


def _python_rule(text):
    m = _FORM.match(text) if text is not None else None
    if not m:
        return None
    date_part, hh, mm, ss, frac, zone = m.groups()
    try:
        day = dt.date.fromisoformat(date_part)
        clock = dt.time(int(hh or 0), int(mm or 0), int(ss or 0), int(((frac or ".0")[1:] + "000000")[:6]))
    except ValueError:
        return None
    offset = dt.timedelta(0)
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        offset = sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return dt.datetime.combine(day, clock) - offset


def _random_time(rng):
    y = rng.choice([2023, 2024, 2025, 1900, 2000])
    mo, d = rng.randint(0, 13), rng.randint(0, 32)
    text = f"{y:04d}-{mo:02d}-{d:02d}"
    if rng.random() < 0.8:
        sep = rng.choice([" ", "T", "  ", "/"])
        text += f"{sep}{rng.randint(0, 25):02d}:{rng.randint(0, 61):02d}:{rng.randint(0, 61):02d}"
        if rng.random() < 0.3:
            text += "." + "".join(rng.choice("0123456789") for _ in range(rng.randint(1, 9)))
        if rng.random() < 0.4:
            text += rng.choice(["Z", "+05:30", "-03:00", "+00:00", "z", "+0530"])
    if rng.random() < 0.05:
        text = rng.choice(["", "soon", " " + text, text + " ", "31/12/2024 10:00"])
    return text


def test_time_rule_matches_python(spark):
    rng = random.Random(23)
    texts = [_random_time(rng) for _ in range(4000)] + [None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["ts"] for r in df.select(
        "i", F.date_format(parse_sales_time(F.col("t")), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("ts")).collect()}
    parsed = 0
    for i, text in enumerate(texts):
        want = _python_rule(text)
        want = None if want is None else want.strftime("%Y-%m-%d %H:%M:%S.%f")
        parsed += want is not None
        assert got[i] == want, text
    assert parsed > 500
