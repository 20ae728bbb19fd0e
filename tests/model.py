"""A row-by-row Python model of parsing, cleaning and year repair, written independently
of the Spark expressions (procedural scanning instead of one header pattern)."""

import datetime as dt
import re

FAC = ("kern user mail daemon auth syslog lpr news uucp cron authpriv ftp ntp audit alert clock "
       "local0 local1 local2 local3 local4 local5 local6 local7").split()
SEV = "emerg alert crit err warning notice info debug".split()
MON = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()
TS = re.compile(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?(Z|([+-])(\d{2}):(\d{2}))")


def clean(line):
    if line.startswith("﻿"):
        line = line[1:]
    if line.endswith("\r"):
        line = line[:-1]
    return line


def parse_ts(s):
    m = TS.fullmatch(s)
    if not m:
        return None, None
    y, mo, d, h, mi, se = (int(m.group(i)) for i in range(1, 7))
    if int(m.group(10) or 0) > 23 or int(m.group(11) or 0) > 59:
        return None, None
    frac = int((m.group(7) or "").ljust(6, "0") or 0)
    try:
        t = dt.datetime(y, mo, d, h, mi, se, frac)
    except ValueError:
        return None, None
    if m.group(8) == "Z":
        off = 0
    else:
        off = (int(m.group(10)) * 60 + int(m.group(11))) * (-1 if m.group(9) == "-" else 1)
    return t, off


def scan_sd(rest):
    """Length of the structured data at the start of rest, or None."""
    if rest.startswith("-"):
        return 1
    i, n = 0, len(rest)
    if not rest.startswith("["):
        return None
    while i < n and rest[i] == "[":
        i += 1
        while i < n and rest[i] != "]":
            i += 2 if rest[i] == "\\" else 1
        if i >= n:
            return None
        i += 1
    return i


def nil(x):
    return None if x == "-" else x


def parse5424(line):
    m = re.match(r"<(\d{1,3})>1 ", line)
    if not m or int(m.group(1)) > 191:
        return None
    toks = line[m.end():].split(" ", 5)
    if len(toks) < 6 or any(t == "" for t in toks[:5]):
        return None
    rest = toks[5]
    k = scan_sd(rest)
    if k is None or (k < len(rest) and rest[k] != " "):
        return None
    local, off = parse_ts(toks[0])
    return dict(pri=int(m.group(1)), local_ts=local, offset_min=off, host=nil(toks[1]), app=nil(toks[2]),
                proc_id_raw=nil(toks[3]), msg_id_raw=nil(toks[4]), msg=rest[k + 1:], payload_type="rfc5424")


R3164 = re.compile(r"<(\d{1,3})>(" + "|".join(MON) + r") {1,2}(\d{1,2}) (\d{2}):(\d{2}):(\d{2}) ([^ \x00]+) ([^\[:\x00]+)(\[[^\]\x00]*\])?: ?(.*)", re.S)


def parse3164(line, path):
    m = R3164.fullmatch(line)
    if not m or int(m.group(1)) > 191:
        return None
    ym = re.match(r"syslog_(\d{4})_\d{2}_\d{2}", path.rsplit("/", 1)[-1])
    year = int(ym.group(1)) if ym else 2025
    try:
        se = int(m.group(6))
        t = dt.datetime(year, MON.index(m.group(2)) + 1, int(m.group(3)), int(m.group(4)), int(m.group(5)), se)
    except ValueError:
        t = None
    pid = m.group(9)
    return dict(pri=int(m.group(1)), local_ts=t, offset_min=0, host=m.group(7), app=m.group(8),
                proc_id_raw=pid[1:-1] if pid else None, msg_id_raw=None, msg=m.group(10), payload_type="rfc3164")


def parse(path, line):
    line = clean(line)
    p = parse5424(line) or parse3164(line, path)
    if p is None:
        return dict(pri=None, facility=None, severity=None, local_ts=None, offset_min=None, host=None, app=None,
                    proc_id_raw=None, msg_id_raw=None, msg=line, payload_type="unknown")
    p["facility"], p["severity"] = FAC[p["pri"] // 8], SEV[p["pri"] % 8]
    return p


def lenient(s):
    if s is None or not re.fullmatch(r"[ \t\n\x0b\f\r]*[+-]?[0-9]+[ \t\n\x0b\f\r]*", s):
        return None
    v = int(s.strip())
    return v if -2**31 <= v < 2**31 else None


def excluded(p, names):
    ex = {n.lower() for n in names}
    return (p["host"] is not None and p["host"].lower() in ex) or (bool(p["app"]) and p["app"].lower() in ex)


def repair(rows):
    """rows: parsed timed rows of one file in line order; adds rule and repaired local_ts."""
    anchor = None
    for r in rows:
        t = r["local_ts"]
        r["written_ts"] = t
        if anchor is None:
            r["rule"], anchor = "unchanged", t
            continue
        if anchor.month == t.month and t.year > anchor.year:
            rule, year = "ahead", anchor.year
        elif anchor.month == 12 and t.month == 1 and t.year == anchor.year:
            rule, year = "behind", t.year + 1
        else:
            r["rule"], anchor = "unchanged", t
            continue
        try:
            r["local_ts"] = t.replace(year=year, microsecond=0)
            r["rule"] = rule
        except ValueError:
            r["local_ts"], r["rule"] = None, "rejected"
    return rows


def staged(lines, names):
    """lines: iterable of (file_path, line_no, line) -> kept, repaired rows with created_on."""
    by_file = {}
    for path, no, line in lines:
        p = parse(path, line)
        p.update(file_path=path, line_no=no)
        if excluded(p, names) or p["local_ts"] is None:
            continue
        by_file.setdefault(path, []).append(p)
    out = []
    for path, rows in by_file.items():
        for r in repair(sorted(rows, key=lambda x: x["line_no"])):
            r["pid"], r["msg_id"] = lenient(r["proc_id_raw"]), lenient(r["msg_id_raw"])
            r["created_on"] = r["local_ts"] - dt.timedelta(minutes=r["offset_min"]) if r["local_ts"] else None
            out.append(r)
    return out


def daily_counts(rows, max_days):
    rows = [r for r in rows if r["rule"] != "rejected"]
    days = sorted({r["created_on"].date() for r in rows}, reverse=True)
    cutoff = days[:max_days][-1] if days else None
    counts = {}
    for r in rows:
        d = r["created_on"].date()
        if d >= cutoff:
            k = (d, r["host"], r["app"])
            counts[k] = counts.get(k, 0) + 1
    return counts
