"""A straightforward Python reading of report files, to check the Spark parser.

It follows the file rules line by line with the ``csv`` module and plain
loops; it is meant for the small test tables only.
"""

from __future__ import annotations

import csv
import re
from decimal import Decimal, InvalidOperation, ROUND_HALF_UP

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
NAME = re.compile(r"(imports|exports)_([A-Za-z]+)_([A-Za-z]+)_[0-9]+\.csv")
SERIES = {
    "imports": ("imports", "partner_world_exports", "reporter_world_imports"),
    "exports": ("exports", "partner_world_imports", "reporter_world_exports"),
}


def parse_value(text):
    if text is None:
        return Decimal(0)
    t = text.strip(" ")
    if not NUMBER.fullmatch(t):
        return Decimal(0)
    try:
        d = Decimal(t).quantize(Decimal("0.001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return Decimal(0)
    return d if abs(d) < Decimal(10) ** 17 else Decimal(0)


def split_lines(body):
    if body.startswith("﻿"):
        body = body[1:]
    return re.split(r"\r?\n", body)


def fields(line):
    return next(csv.reader([line]))


def check(body):
    """(reason, first_year, lines) of one body."""
    lines = split_lines(body)
    if not lines[0].startswith("Bilateral trade between"):
        return "not_report", None, lines
    if len(lines) < 15:
        return "bad_header", None, lines
    head = fields(lines[14])
    year = None
    if len(head) >= 19:
        m = re.fullmatch(r"Value in ([0-9]{4})", head[2])
        if m:
            y = int(m.group(1))
            if all(head[s + i] == f"Value in {y + i}" for s in (2, 8, 14) for i in range(5)):
                year = y
    if year is None:
        return "bad_header", None, lines
    for line in lines[15:]:
        if line != "" and len(fields(line)) != 19:
            return "bad_row", year, lines
    return None, year, lines


def rejects(files):
    out = []
    for f in files:
        reason, _, _ = check(f["body"])
        if reason:
            out.append((f["file_id"], f["file_name"], f["fetched_at"], reason))
    return out


def parse(files, y0=2021, y1=2024):
    best = {}
    for f in files:
        reason, year, lines = check(f["body"])
        m = NAME.fullmatch(f["file_name"])
        if reason or not m:
            continue
        key = (m.group(2).upper(), m.group(3).upper(), m.group(1))
        rank = (f["fetched_at"], f["file_id"])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, year, lines, f["file_id"])
    sums = {}
    for (rep, par, direction), (_, year, lines, file_id) in best.items():
        for line in lines[15:]:
            if line == "":
                continue
            cells = fields(line)
            code = cells[0].replace("'", "").strip(" ")
            if code == "" or code.upper() == "TOTAL":
                continue
            for b, start in enumerate((2, 8, 14)):
                for i in range(5):
                    y = year + i
                    if y0 <= y <= y1:
                        k = (rep, par, SERIES[direction][b], code, y, file_id)
                        sums[k] = sums.get(k, Decimal(0)) + parse_value(cells[start + i])
    return [(*k[:5], v, k[5]) for k, v in sums.items()]
