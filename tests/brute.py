"""Plain-Python restatement of the log reading rules, used as a test oracle.

It reads one file at a time with a character-level state machine, the most
direct way to state the rules, and is only meant for small test inputs.
"""

from __future__ import annotations

import re

VALID = re.compile(
    r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]?|0+[0-3]?[0-7]{0,2})"
    r"(?:\.(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]?|0+[0-3]?[0-7]{0,2})){3}[ \t\n\x0b\f\r]*"
)
CANONICAL = re.compile(r"(?:(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])\.){3}"
                       r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])")


def name_accepted(name: str) -> bool:
    pieces = name.split(".")
    if len(pieces) != 2 or pieces[1] != "csv":
        return False
    return len(pieces[0].split(" ")) in (2, 3)


def environment(name: str) -> str:
    return " ".join(name.split(".")[0].split(" ")[:2])


def is_valid(addr) -> bool:
    return addr is not None and VALID.fullmatch(addr) is not None


def ip_key(addr: str) -> int:
    parts = addr.rstrip(" \t\n\x0b\f\r").split(".")
    return (int(parts[0]) << 24) + (int(parts[1]) << 16) + (int(parts[2]) << 8) + int(parts[3])


def file_text_lines(rows):
    """rows: iterable of (line_no, text). Distinct line numbers in order, cut at the first null."""
    seen = {}
    for n, t in rows:
        seen[n] = t
    out = []
    for n in sorted(seen):
        t = seen[n]
        if t is None:
            break
        if n == 1 and t.startswith("\ufeff"):
            t = t[1:]
        if t.endswith("\r"):
            t = t[:-1]
        out.append((n, t))
    return out


def parse_records(rows):
    """Records of one file as (first line_no, [fields], blank_lines_before) tuples, blank lines skipped.

    Returns (records, blank_line_numbers).
    """
    lines = file_text_lines(rows)
    records = []
    blanks = []
    i = 0
    while i < len(lines):
        n, t = lines[i]
        if t == "":
            blanks.append(n)
            i += 1
            continue
        fields = []
        cur = []
        state = "start"  # start, plain, quoted, quote_seen
        start_line = n
        text = t
        pos = 0
        while True:
            if pos == len(text):
                if state == "quoted":
                    i += 1
                    if i >= len(lines):
                        break
                    cur.append("\n")
                    text = lines[i][1]
                    pos = 0
                    continue
                break
            c = text[pos]
            pos += 1
            if state == "start":
                if c == '"':
                    state = "quoted"
                elif c == ",":
                    fields.append("".join(cur))
                    cur = []
                else:
                    cur.append(c)
                    state = "plain"
            elif state == "plain":
                if c == ",":
                    fields.append("".join(cur))
                    cur = []
                    state = "start"
                else:
                    cur.append(c)
            elif state == "quoted":
                if c == '"':
                    state = "quote_seen"
                else:
                    cur.append(c)
            else:  # quote_seen
                if c == '"':
                    cur.append('"')
                    state = "quoted"
                elif c == ",":
                    fields.append("".join(cur))
                    cur = []
                    state = "start"
                else:
                    cur.append(c)
                    state = "plain"
        fields.append("".join(cur))
        records.append((start_line, fields))
        i += 1
    return records, blanks


def scan_files(files, lines):
    """files: {file_id: environment}; lines: iterable of (file_id, line_no, text).

    Returns (headers, rows): headers maps file_id to its header fields (files
    without a record are absent); rows are (file_id, line_no, source_ip, environment).
    """
    per_file = {}
    for fid, n, t in lines:
        if fid in files:
            per_file.setdefault(fid, []).append((n, t))
    headers = {}
    rows = []
    for fid, env in files.items():
        recs, _ = parse_records(per_file.get(fid, []))
        if not recs:
            continue
        header = recs[0][1]
        headers[fid] = header
        if "Source IP" not in header:
            continue
        p = header.index("Source IP")
        for n, fields in recs[1:]:
            if p < len(fields):
                rows.append((fid, n, fields[p], env))
    return headers, rows
