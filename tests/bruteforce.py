"""Plain-Python statement of the staged-file rules, used to check the Spark jobs on small data."""

from __future__ import annotations

from collections import defaultdict

import pyarrow.parquet as pq

BOM = "\ufeff"


def split_lenient(line: str) -> list[str]:
    """Character-by-character split in which text behind a closing quote belongs to its field."""
    fields, quoted, at = [""], False, 0
    while at < len(line):
        char = line[at]
        if quoted and line.startswith('""', at):
            fields[-1] += '"'
            at += 1
        elif quoted and char == '"':
            quoted = False
        elif not quoted and char == ",":
            fields.append("")
        elif not quoted and char == '"' and (at == 0 or line[at - 1] == ",") and not fields[-1]:
            quoted = True
        else:
            fields[-1] += char
        at += 1
    return fields


def split(line: str, d: str = ",", q: str = '"') -> list[str]:
    """Character-by-character split: a quote opens a field only as its first character, and closes it only before its end."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == q:
            i += 1
            buf = []
            while i < n:
                c = line[i]
                if c == q:
                    if i + 1 < n and line[i + 1] == q:
                        buf.append(q)
                        i += 2
                        continue
                    if i + 1 == n or line[i + 1] == d:
                        i += 1
                        break
                buf.append(c)
                i += 1
            fields.append("".join(buf))
            if i < n and line[i] == d:
                i += 1
                continue
            return fields
        j = line.find(d, i)
        if j < 0:
            fields.append(line[i:])
            return fields
        fields.append(line[i:j])
        i = j + 1


def record(names: list[str], fields: list[str]) -> dict[str, str]:
    out: dict[str, str | None] = {}
    for i, name in enumerate(names):
        out[name] = fields[i] if i < len(fields) else None
    return {k: v for k, v in out.items() if v not in (None, "")}


def matches(path: str, datasets=("insurance", "steam")) -> bool:
    return any(path.startswith(f"{ds}/") for ds in datasets) and path.endswith(".csv.gz")


def read_uploads(stage_lines_path: str, latest_only: bool = True):
    """{(path, staged_at): [(line_no, text)]} of matching paths, ordered by line_no."""
    t = pq.read_table(stage_lines_path).to_pylist()
    uploads = defaultdict(list)
    for r in t:
        if matches(r["path"]):
            uploads[(r["path"], r["staged_at"])].append((r["line_no"], r["line"]))
    if latest_only:
        latest = {}
        for path, at in uploads:
            if path not in latest or at > latest[path]:
                latest[path] = at
        uploads = {k: v for k, v in uploads.items() if latest[k[0]] == k[1]}
    return {k: sorted(v) for k, v in uploads.items()}


def parse_upload(lines, split=split):
    """(header_line_no, names, [(line_no, fields, record)]) of one upload, or None without header."""
    header = None
    rows = []
    for line_no, line in lines:
        text = line[:-1] if line.endswith("\r") else line
        if text.strip(" ") == "":
            continue
        if header is None:
            names = [f.upper() for f in split(text.removeprefix(BOM))]
            header = (line_no, names)
            continue
        fields = split(text)
        rows.append((line_no, fields, record(header[1], fields)))
    if header is None:
        return None
    return header[0], header[1], rows
