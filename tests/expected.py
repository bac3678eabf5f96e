"""What some jobs return, worked out row by row in plain Python from the source tables."""

from __future__ import annotations

import datetime as dt
import glob
from collections import Counter, defaultdict
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq

NEWEST = dt.datetime.max  # an unknown time counts as the newest


class Tables:
    """The rows of each Parquet table of a folder, as dictionaries."""

    def __init__(self, folder: str):
        self.folder = folder

    def __getattr__(self, name: str) -> list[dict]:
        rows = pq.read_table(sorted(glob.glob(f"{self.folder}/{name}.parquet"))[0]).to_pylist()
        setattr(self, name, rows)
        return rows

    def by(self, name: str, key: str) -> dict:
        found = defaultdict(list)
        for row in getattr(self, name):
            found[row[key]].append(row)
        return found


def _newest(rows: list[dict], time: str) -> list[dict]:
    newest = max((r[time] or NEWEST for r in rows), default=None)
    return [r for r in rows if (r[time] or NEWEST) == newest]


def _padded(code: str | None) -> str | None:
    return code.zfill(8) if code and len(code) < 8 and code.isascii() and code.isdigit() else code


def _seller_rows(t: Tables) -> list[tuple]:
    sellers, received = t.by("distributor_details", "pos_application_rk"), {
        r["pos_application_rk"]: r["proposal_received_dt"] for r in t.applications}
    nobody = [{"fls_cd": None, "fls_agency_cd": None}]
    return [(key, s["fls_cd"], s["fls_agency_cd"], received.get(key) and received[key].date())
            for key in {*sellers, *received} for s in sellers.get(key, nobody)]


def application_sellers(t: Tables) -> Counter:
    return Counter((k, s, a, d and d.strftime("%d/%m/%Y")) for k, s, a, d in _seller_rows(t))


def eligible_candidates(t: Tables) -> Counter:
    codes = defaultdict(list)
    for r in t.employee_codes:
        if r["subty"] == "0050":
            codes[str(r["pernr"])].append(r)
    masters = defaultdict(list)
    for r in t.agents:
        if r["agntcoy"] == "2":
            masters[r["agntnum"]].append(bool(r["agtype"]))
    found = defaultdict(list)
    for key, seller, agency, day in _seller_rows(t):
        for c in codes.get(seller, ()) if seller and not agency else ():
            covers = day is not None and c["endda"] is not None and c["begda"] <= day <= c["endda"]
            agent = _padded(c["usrid"])
            for known in masters.get(agent, [False]):
                found[key].append((covers, known, c["endda"] == dt.date(9999, 12, 31), (key, agent, c["begda"], c["endda"], c["pernr"])))
    out = Counter()
    for rows in found.values():
        sole = sum(covers for covers, *_ in rows) == 1
        kept = [row for covers, known, open_end, row in rows if known and (covers if sole else open_end)]
        out.update(row for row in kept if row[2] == max(r[2] for r in kept))
    return out


def agency_repair_outcomes(t: Tables) -> Counter:
    repaired = {row[0] for row in eligible_candidates(t) if row[1]}
    rows = defaultdict(list)
    for key, seller, agency, _ in _seller_rows(t):
        rows[key].append((seller, agency))
    counts = Counter("present" if any(a for _, a in r) else "repaired" if key in repaired
                     else "unrepaired" if any(s for s, _ in r) else "no_seller" for key, r in rows.items())
    return Counter(counts.items())


def _matches(t: Tables, proposed: tuple[str, str] | None = None) -> list[list[str]]:
    """The policies that each row of dates matches."""
    policies = Counter(r["chdrnum"] for r in t.policies if r["cnttype"] not in (None, "SPG"))

    def life(company) -> bool:
        try:
            return Decimal(company) == 2
        except (InvalidOperation, TypeError):
            return False

    return [[r["chdrnum"]] * policies[r["chdrnum"]] if life(r["chdrcoy"]) and r["chdrnum"][:1] not in ("7", "8", "9") else []
            for r in t.policy_dates if proposed is None or _date(r["hpropdte"]) and proposed[0] <= r["hpropdte"] <= proposed[1]]


def _date(packed: str | None) -> dt.date | None:
    try:
        return dt.date(int(packed[:4]), int(packed[4:6]), int(packed[6:])) if packed and len(packed) == 8 else None
    except ValueError:
        return None


def policy_scope(t: Tables) -> Counter:
    return Counter((number,) for found in _matches(t) for number in found or [None])


def proposal_window_scope(t: Tables) -> Counter:
    return Counter((number,) for found in _matches(t, ("20191201", "20191231")) for number in found)


def _numbers(t: Tables) -> dict[str, list[str | None]]:
    """The proposal numbers of every policy row's number."""
    proposals, receipts = t.by("applications", "policy_no"), t.by("receipts", "chdrnum")
    return {p: [a["pos_application_no"] or r["ttmprcno"] if a["pos_application_no"] is None else a["pos_application_no"]
                for a in _newest(proposals.get(p, []), "record_created_dt") or [{"pos_application_no": None}]
                for r in _newest(receipts.get(p, []), "datime") or [{"ttmprcno": None}]]
            for p in {r["chdrnum"] for r in t.policies}}


def extract_application_links(t: Tables) -> Counter:
    statuses, numbers, out = t.by("applications", "pos_application_no"), _numbers(t), Counter()
    for policy in t.policies:
        for number in numbers[policy["chdrnum"]]:
            found = statuses.get(number) if number is not None else None
            out.update((policy["chdrnum"], number, s["application_status_rk"]) for s in found or [{"application_status_rk": None}])
    return out


def policies_without_application(t: Tables) -> Counter:
    paid = {r["chdrnum"] for r in t.receipts}
    return Counter((p, p in paid) for p, numbers in _numbers(t).items() if not any(n is not None for n in numbers))


def policy_premium_summary(t: Tables) -> Counter:
    covers, numbers = t.by("cover_lines", "chdrnum"), _numbers(t)

    def total(policy: str, column: str) -> Decimal | None:
        for state in ("issued", "proposed"):
            values = [c[column] for c in covers.get(policy, ()) if c["cover_state"] == state and c[column] is not None]
            if values:
                return sum(values)

    return Counter({(p["chdrnum"], total(p["chdrnum"], "singp" if p["billfreq"] == "00" else "instprem"), total(p["chdrnum"], "sumins"), n)
                    for p in t.policies if p["chdrnum"][:1] != "8" and p["statcode"] not in (None, "QR") for n in numbers[p["chdrnum"]]})


def assert_rows(df, want: Counter) -> None:
    got = Counter(tuple(r) for r in df.collect())
    assert got == want, f"missing {list((want - got).items())[:3]}, extra {list((got - want).items())[:3]}"
