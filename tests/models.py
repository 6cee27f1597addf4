"""Plain sequential models of the lifecycle rules, one request at a time.

They mirror the request-by-request behaviour the bulk jobs must reproduce
and are deliberately naive: loops over rows in order, dictionaries as tables.
"""

from __future__ import annotations

import re

import pandas as pd

# Unicode White_Space characters plus '-', removed from typed mobiles.
_WS = "\t\n\x0b\x0c\r \x85\xa0                　"
_STRIP = re.compile("[" + re.escape(_WS) + "-]+")


def local_mobile(v) -> str:
    if v is None or (isinstance(v, float) and pd.isna(v)) or v == "":
        return ""
    s = _STRIP.sub("", v)
    if s.startswith("+94"):
        return "0" + s[3:]
    if s.startswith("94"):
        return "0" + s[2:]
    return s


def blank(v) -> bool:
    return v is None or (isinstance(v, float) and pd.isna(v)) or v == ""


def _records(df: pd.DataFrame) -> list[dict]:
    return [{k: (None if (not isinstance(v, (list, tuple)) and pd.isna(v)) else v)
             for k, v in r.items()} for r in df.to_dict("records")]


def resolve(req_campaign, ts, campaigns: list[dict]):
    live = [c for c in campaigns if c["status"] == "active" and c["end_date"] is not None
            and c["end_date"] > ts]
    if not blank(req_campaign) and any(c["campaign_id"] == req_campaign for c in live):
        return req_campaign
    if not live:
        return None
    best = max(live, key=lambda c: (c["created_at"] is not None, c["created_at"] or 0, c["id"]))
    return best["campaign_id"]


def claims(requests: pd.DataFrame, campaigns: pd.DataFrame, vouchers: pd.DataFrame,
           order=("ts", "request_id")) -> dict:
    """request_id → (outcome, campaign_id, claim_id or a marker for the winning request)."""
    camps = _records(campaigns)
    stored = {}
    for v in sorted(_records(vouchers), key=lambda v: v["id"]):
        stored.setdefault((local_mobile(v["customer_mobile"]), v["ad_id"]), v["claim_id"])
    reqs = _records(requests.drop_duplicates("request_id").sort_values(list(order)))
    out, claimed = {}, {}
    for r in reqs:
        mobile = local_mobile(r["customer_mobile"])
        if mobile == "" or blank(r["campaign_id"]) or blank(r["ad_id"]):
            out[r["request_id"]] = ("missing_fields", None, None)
            continue
        cid = resolve(r["campaign_id"], r["ts"], camps)
        if cid is None:
            out[r["request_id"]] = ("no_active_campaign", None, None)
            continue
        key = (mobile, r["ad_id"])
        if key in stored:
            out[r["request_id"]] = ("already_claimed", cid, stored[key])
        elif key in claimed:
            out[r["request_id"]] = ("already_claimed", cid, ("request", claimed[key]))
        else:
            claimed[key] = r["request_id"]
            out[r["request_id"]] = ("claimed", cid, ("new", r["request_id"]))
    return out


def redemptions(requests: pd.DataFrame, shops: pd.DataFrame, vouchers: pd.DataFrame,
                order=("ts", "request_id")) -> dict:
    """request_id → (outcome, claim_id, shop_id)."""
    slug = {}
    for s in sorted(_records(shops), key=lambda s: s["id"]):
        slug.setdefault(s["qr_slug"], s["shop_id"])
    by_code = {}
    for v in sorted(_records(vouchers), key=lambda v: v["id"]):
        by_code.setdefault(v["voucher_code"], dict(v))
    out = {}
    for r in _records(requests.drop_duplicates("request_id").sort_values(list(order))):
        if blank(r["voucher_code"]) or blank(r["shop_slug"]):
            out[r["request_id"]] = ("missing_fields", None, None)
            continue
        if r["shop_slug"] not in slug:
            out[r["request_id"]] = ("shop_not_found", None, None)
            continue
        shop_id = slug[r["shop_slug"]]
        v = by_code.get(r["voucher_code"])
        if v is None:
            out[r["request_id"]] = ("voucher_not_found", None, shop_id)
            continue
        status = v["claim_status"]
        if status == "redeemed":
            o = "already_redeemed"
        elif status == "expired" or v["expiry_status"] == "expired":
            o = "expired"
        elif status == "disabled":
            o = "disabled"
        else:
            o = "redeemed"
            v["claim_status"] = "redeemed"
        out[r["request_id"]] = (o, v["claim_id"], shop_id)
    return out


def slug_base(name) -> str:
    s = re.sub(r"[^a-z0-9]+", "-", (name or "").lower())
    return s.strip("-")


def slugs(registrations: list[tuple], existing: set) -> dict:
    """registrations: (request_id, ts, shop_name) → request_id → slug, taking the first free candidate."""
    taken = set(existing)
    out = {}
    for rid, _ts, name in sorted(registrations, key=lambda r: (r[1], r[0])):
        base = slug_base(name)
        k = 0
        while True:
            cand = base if k == 0 else f"{base}-{k}"
            if cand not in taken:
                break
            k += 1
        taken.add(cand)
        out[rid] = cand
    return out


def renames(requests: list[dict], staff: list[dict]) -> dict:
    """request_id → (outcome, final username of the actor)."""
    names = {s["id"]: s["username"] for s in staff}
    stored_holder = {s["username"]: s["id"] for s in staff}
    taken_in_run = set()
    current = dict(names)
    out = {}
    for r in sorted(requests, key=lambda r: (r["ts"], r["request_id"])):
        a, n = r["actor_id"], r["name"]
        if a is None or a not in names:
            out[r["request_id"]] = "not_found"
        elif blank(n) or n == current[a]:
            out[r["request_id"]] = "unchanged"
        elif (n in stored_holder and stored_holder[n] != a) or n in taken_in_run:
            out[r["request_id"]] = "name_taken"
        else:
            out[r["request_id"]] = "renamed"
            current[a] = n
            taken_in_run.add(n)
    final = {}
    for r in requests:
        a = r["actor_id"]
        final[r["request_id"]] = (out[r["request_id"]], current.get(a) if a in names else None)
    return final
