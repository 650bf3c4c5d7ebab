"""What the geocoder should find, worked out row by row in plain Python."""

from __future__ import annotations

from collections import defaultdict

import duckdb

CUTOFF = 2014


def table(con: duckdb.DuckDBPyConnection, name: str) -> list[dict]:
    found = con.execute(f"SELECT * FROM {name}")
    columns = [c[0] for c in found.description]
    return [dict(zip(columns, row)) for row in found.fetchall()]


def _dashed(part: str | None) -> str:
    return f"-{part.strip(' ')}" if part and part.strip(" ") else ""


def permit_key(p: dict) -> str:
    zip_code = p["zip"] if p["zip"] and p["zip"].strip(" ") else "99999"
    street = f"{_dashed(p['pre_dir'])}{p['street'] or ''}-{_dashed(p['post_dir'])}"
    return f"{p['addr_number'] or ''}-{street}{p['city'] or ''}{zip_code}"


def site_key(s: dict) -> str | None:
    if None in (s["house"], s["street"], s["community"], s["zip"]):
        return None
    street = f"{_dashed(s['unit'])}{_dashed(s['pre_dir'])}{s['street']}-{_dashed(s['suffix_dir'])}"
    return f"{s['house']}-{street}{s['community'][:50]}{s['zip'][:50]}"


def finalled(con: duckdb.DuckDBPyConnection) -> set[str]:
    """Permit numbers with a passed final inspection."""
    final = {c["inspection_code"] for c in table(con, "inspection_codes") if c["is_final"] == 1 and c["code_type"] not in (None, 1)}
    return {i["permit_no"] for i in table(con, "inspections") if i["inspection_code"] in final and i["result"] in ("A", "P")}


def eligibility(con: duckdb.DuckDBPyConnection) -> dict[int, tuple[bool, bool, bool, bool, bool]]:
    """Per project: m_recent, m_undated, a_open, a_recent, eligible."""
    done, masters, trades = finalled(con), defaultdict(list), defaultdict(list)
    for m in table(con, "master_permits"):
        masters[m["base_id"]].append((m["co_date"] is None and m["void_date"] is None, m["issue_date"]))
    for a in table(con, "assoc_permits"):
        trades[a["base_id"]].append((a["void_date"] is None and a["permit_no"] not in done, a["issue_date"]))
    recent = lambda permits: any(open_ and day is not None and day.year > CUTOFF for open_, day in permits)
    out = {}
    for p in table(con, "permits"):
        m, a = masters[p["base_id"]], trades[p["base_id"]]
        m_recent, a_recent = recent(m), recent(a)
        m_undated = not m or any(open_ and day is None for open_, day in m)
        a_open = not a or any(open_ for open_, _ in a)
        out[p["base_id"]] = m_recent, m_undated, a_open, a_recent, (m_recent and a_open) or (m_undated and a_recent)
    return out


def candidates(con: duckdb.DuckDBPyConnection, stale_only: bool = True) -> list[dict]:
    """Permits to geocode, with `lookup_key` and the three reasons why; all eligible ones unless `stale_only`."""
    eligible, out = eligibility(con), []
    for p in table(con, "permits"):
        if not (p["parcel_no"] or "").strip(" ") or not eligible[p["base_id"]][4]:
            continue
        key = permit_key(p)
        why = {
            "never": p["geocoded_at"] is None,
            "parcel_changed": p["parcel_no"].rstrip(" ") != (p["geocoded_parcel"] or "").rstrip(" "),
            "address_changed": key.rstrip(" ") != (p["geocoded_address"] or "").rstrip(" "),
        }
        if any(why.values()) or not stale_only:
            out.append({**p, **why, "lookup_key": key})
    return out


def _stored(v: float | None) -> int | None:
    """Rounded half to even, or None if it can't be stored in 32 bits."""
    return round(v) if v is not None and abs(v) < 3e9 and -(2**31) <= round(v) < 2**31 else None


def resolved(con: duckdb.DuckDBPyConnection, parcels: dict[str, tuple[float, float]], stale_only: bool = True) -> list[tuple]:
    """The candidates with both lookups and the chosen point, given each parcel's centroid."""
    newest: dict[str, dict] = {}
    for s in sorted(table(con, "address_sites"), key=lambda s: s["object_id"]):
        if s["x"] is not None and site_key(s) is not None:
            newest[site_key(s)] = s
    out = []
    for c in candidates(con, stale_only):
        site, parcel = newest.get(c["lookup_key"]), parcels.get(c["parcel_no"])
        source, point = "none", (0.0, 0.0)
        if site and site["x"] != 0:
            source, point = "address", (site["x"], site["y"])
        elif parcel and parcel[0] != 0:
            source, point = "parcel", parcel
        x, y = map(_stored, point)
        bad = x is None or y is None
        out.append((
            c["base_id"], c["lookup_key"], c["parcel_no"],
            site["x"] if site else 0.0, (site["y"] or 0.0) if site else 0.0, *(parcel or (0.0, 0.0)),
            source, None if bad else x, None if bad else y, bad,
        ))
    return out
