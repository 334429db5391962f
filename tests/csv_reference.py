"""A plain-Python restatement of the partner-feed parsing rules, line by line.

Used as a brute-force reference for the Spark CSV operators.
"""

from __future__ import annotations

import datetime as dt
import re

import pyarrow.parquet as pq

ORDER_COLUMNS = ["OrderID", "OrderDate", "Region", "StoreID", "Product", "Quantity", "UnitPrice"]
_INT = re.compile(r"-?[0-9]+")
_DEC = re.compile(r"-?[0-9]+(\.[0-9]+)?")
_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def to_int(s, bits=32):
    if s is None or not _INT.fullmatch(s):
        return None
    v = int(s)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def to_double(s):
    return float(s) if s is not None and _DEC.fullmatch(s) else None


def to_date(s):
    if s is None or not _DATE.fullmatch(s):
        return None
    try:
        return dt.date(int(s[:4]), int(s[5:7]), int(s[8:10]))
    except ValueError:
        return None


TYPERS = {"OrderID": to_int, "OrderDate": to_date, "Region": lambda s: s, "StoreID": to_int,
          "Product": lambda s: s, "Quantity": to_int, "UnitPrice": to_double}


def split_line(line: str) -> list[str]:
    fields, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
            cur.append(ch)
        elif ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return [f[1:-1].replace('""', '"') if len(f) >= 2 and f[0] == '"' and f[-1] == '"' else f for f in fields]


def current_lines(rows: list[dict]) -> list[dict]:
    latest = {}
    for r in rows:
        latest[r["source_file"]] = max(latest.get(r["source_file"], r["delivered_at"]), r["delivered_at"])
    seen, out = set(), []
    for r in rows:
        key = (r["source_file"], r["line_no"], r["delivered_at"])
        if r["delivered_at"] == latest[r["source_file"]] and key not in seen:
            seen.add(key)
            line = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
            out.append({**r, "line": line})
    return out


def load(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def header(line: str) -> list[str]:
    return (line[1:] if line.startswith("\ufeff") else line).split(",")


def parse(rows: list[dict]) -> list[tuple]:
    out = []
    for r in current_lines(rows):
        if r["line_no"] < 2 or r["line"] == "":
            continue
        fields = split_line(r["line"])
        texts = [(fields[i] if i < len(fields) else None) for i in range(7)]
        texts = [t if t != "" else None for t in texts]
        typed = [TYPERS[c](t) for c, t in zip(ORDER_COLUMNS, texts)]
        bad = len(fields) != 7 or any(t is not None and v is None for t, v in zip(texts, typed))
        out.append((r["source_file"], r["line_no"], *typed, r["line"] if bad else None))
    return out


def copy_by_header(rows: list[dict]) -> list[tuple]:
    cur = current_lines(rows)
    heads = {r["source_file"]: [n.lower() for n in header(r["line"])] for r in cur if r["line_no"] == 1}
    out = []
    for r in cur:
        if r["line_no"] < 2 or r["line"] == "":
            continue
        fields = split_line(r["line"])
        names = heads.get(r["source_file"], [])
        vals = []
        for c in ORDER_COLUMNS:
            pos = names.index(c.lower()) if c.lower() in names else -1
            text = fields[pos] if 0 <= pos < len(fields) else None
            vals.append(TYPERS[c](text if text != "" else None))
        out.append((*vals, r["source_file"], r["line_no"]))
    return out


def infer(rows: list[dict]) -> list[tuple]:
    cur = current_lines(rows)
    out = []
    for f in sorted({r["source_file"] for r in cur}):
        lines = [r for r in cur if r["source_file"] == f]
        head = [r for r in lines if r["line_no"] == 1]
        if not head:
            continue
        names = header(head[0]["line"])
        data = [split_line(r["line"]) for r in lines if r["line_no"] >= 2 and r["line"] != ""]
        for i, name in enumerate(names):
            vals = [d[i] for d in data if i < len(d) and d[i] != ""]
            if not vals:
                kind = "string"
            elif all(to_int(v) is not None for v in vals):
                kind = "int"
            elif all(to_int(v, 64) is not None for v in vals):
                kind = "bigint"
            elif all(_DEC.fullmatch(v) for v in vals):
                kind = "double"
            elif all(to_date(v) is not None for v in vals):
                kind = "date"
            else:
                kind = "string"
            out.append((f, i + 1, name, kind))
    return out
