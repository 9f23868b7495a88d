"""Plain-Python statements of the record rules, used as brute-force checks."""

from __future__ import annotations

import datetime as dt
import re

import numpy as np

INT = re.compile(r"^[+-]?[0-9]+$")
DEC = re.compile(r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$")
TIME = re.compile(r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$")


def split_csv(line: str):
    """Fields of a CSV line (quotes optional, "" is a quote), or None if malformed."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                k = line.find('"', j)
                if k < 0:
                    return None
                buf.append(line[j:k])
                if k + 1 < n and line[k + 1] == '"':
                    buf.append('"')
                    j = k + 2
                    continue
                i = k + 1
                break
            fields.append("".join(buf))
            if i == n:
                return fields
            if line[i] != ",":
                return None
            i += 1
        else:
            k = line.find(",", i)
            value = line[i:] if k < 0 else line[i:k]
            if '"' in value[:1]:
                return None
            fields.append(value)
            if k < 0:
                return fields
            i = k + 1


def parse_time(s):
    m = TIME.match(s)
    if not m:
        return None
    mo, d, y, h, mi, se = map(int, m.groups())
    try:
        return dt.datetime(y, mo, d, h, mi, se)
    except ValueError:
        return None


def parse_long(s):
    if not INT.match(s):
        return None
    v = int(s)
    return v if -2**63 <= v < 2**63 else None


def parse_float(s):
    return float(np.float32(float(s))) if DEC.match(s) else None


def decode_line(line: str):
    """(row, reason): row is the 15 typed values or None."""
    f = split_csv(line)
    if f is None or len(f) != 15:
        return None, "field_count"
    dur = parse_long(f[0])
    if dur is None:
        return None, "number"
    st, et = parse_time(f[1]), parse_time(f[2])
    if st is None or et is None:
        return None, "time"
    s_id, e_id, bike = parse_long(f[3]), parse_long(f[7]), parse_long(f[11])
    coords = [parse_float(f[i]) for i in (5, 6, 9, 10)]
    by = 0 if f[13] == "" else parse_long(f[13])
    if by is not None and not -2**31 <= by < 2**31:
        by = None
    if s_id is None or any(c is None for c in coords[:2]) or e_id is None \
            or any(c is None for c in coords[2:]) or bike is None or by is None:
        return None, "number"
    return (dur, st, et, s_id, f[4], coords[0], coords[1], e_id, f[8], coords[2], coords[3],
            bike, f[12], by, f[14]), None


def float_text(x):
    if x is None:
        return None
    s = np.format_float_positional(np.float32(x), unique=True, trim="0")
    if s.endswith("."):
        s += "0"
    if "." not in s:
        s += ".0"
    return s


def quote(s):
    if s is None:
        return ""
    return '"' + s.replace('"', '""') + '"' if any(c in s for c in ',"\r\n') else s


def feed_time_text(t):
    return None if t is None else t.strftime("%Y-%m-%d %I:%M:%S %p")


def epoch_ms(t):
    if t is None:
        return None
    return int((t.replace(tzinfo=None) - dt.datetime(1970, 1, 1)) / dt.timedelta(milliseconds=1))


def parse_feed_time(s):
    if s is None:
        return None
    for fmt in ("%Y-%m-%d %I:%M:%S %p", "%Y-%m-%d %H:%M:%S %p"):
        try:
            return dt.datetime.strptime(s, fmt)
        except ValueError:
            pass
    return None
