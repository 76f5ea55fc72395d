"""A plain-Python statement of the page landing rules, used as a brute-force
check of the DataFrame implementation on the test tables."""

from __future__ import annotations

import json
from collections import defaultdict

from citydesk.schema import RAW_TEXT_COLUMNS


def _objects(body):
    """The list of objects of a body, or None when it is not a JSON array of objects."""
    if body is None:
        return None
    try:
        value = json.loads(body, parse_float=str, parse_int=str)
    except ValueError:
        return None
    if not isinstance(value, list) or not all(isinstance(o, dict) for o in value):
        return None
    return value


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return v


def raw_row(obj):
    return tuple(_text(obj.get(c)) for c in RAW_TEXT_COLUMNS)


def scan(pages):
    """pages: dicts with the api_pages columns.  Returns (landed, report, quarantine)."""
    by_slice = defaultdict(list)
    for p in pages:
        by_slice[(p["run_id"], p["slice_id"])].append(p)
    landed, report, quarantine = [], [], []
    for (run, sl), attempts in sorted(by_slice.items()):
        final = {}
        for p in attempts:
            o = p["page_offset"]
            if o not in final or p["attempt"] > final[o]["attempt"]:
                final[o] = p
        landed_ids, expected, complete, stop_offset, stop_point = set(), 0, False, None, None
        records = 0
        for o in sorted(final):
            p = final[o]
            objs = _objects(p["body"]) if p["http_status"] == 200 else None
            accepted = objs is not None and all(x.get("unique_key") is not None for x in objs)
            if not accepted:
                stop_offset = stop_point = o
                break
            landed_ids.add(p["page_id"])
            records += len(objs)
            for x in objs:
                landed.append(raw_row(x) + (p["fetched_at"], p["page_id"]))
            if len(objs) < p["page_limit"]:
                complete, stop_point = True, o
                break
            expected = o + p["page_limit"]
        else:
            stop_offset = stop_point = expected
        report.append(
            (
                run, sl, len(landed_ids), records, len(attempts),
                sum(1 for p in attempts if p["http_status"] != 200), complete, stop_offset,
            )
        )
        for p in attempts:
            if p["page_id"] in landed_ids:
                continue
            if final[p["page_offset"]] is not p:
                reason = "retried"
            elif p["page_offset"] > stop_point:
                reason = "after_stop"
            elif p["http_status"] is None:
                reason = "no_response"
            elif p["http_status"] != 200:
                reason = "http_error"
            elif _objects(p["body"]) is None:
                reason = "malformed_body"
            else:
                reason = "missing_unique_key"
            quarantine.append((p["page_id"], run, sl, p["page_offset"], p["attempt"], p["http_status"], reason))
    return landed, report, quarantine


def json_landing(pages):
    out = []
    for p in pages:
        if p["http_status"] != 200:
            continue
        objs = _objects(p["body"])
        for i, x in enumerate(objs or []):
            out.append((p["page_id"], i) + raw_row(x))
    return out


def _json_type(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    return "string"


def schema_drift(pages):
    agg = {}
    for p in pages:
        if p["http_status"] != 200 or p["body"] is None:
            continue
        try:
            value = json.loads(p["body"], parse_float=lambda s: ("number", s), parse_int=lambda s: ("number", s))
        except ValueError:
            continue
        if not isinstance(value, list) or not all(isinstance(o, dict) for o in value):
            continue
        for o in value:
            for k, v in o.items():
                t = "number" if isinstance(v, tuple) else _json_type(v)
                n, lo, hi = agg.get((k, t), (0, None, None))
                ts = p["fetched_at"]
                agg[(k, t)] = (n + 1, ts if lo is None or ts < lo else lo, ts if hi is None or ts > hi else hi)
    return [(k, t, k in RAW_TEXT_COLUMNS, n, lo, hi) for (k, t), (n, lo, hi) in agg.items()]
