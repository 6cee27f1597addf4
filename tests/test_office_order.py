"""Back-office calls equal a loop that applies one call at a time; all rows are made up for the test."""

from __future__ import annotations

import collections
import json
import random
import re
import threading
from datetime import datetime, timedelta

import pytest

from promolake.operators import campaign_admin, staff_admin
from promolake.plans.backoffice import apply_api_requests
from promolake.sources.schemas import SNAPSHOT_SCHEMAS
from promolake.sources.tables import Tables
from tests.models import slug_base
from tests.test_customers_owners_settlement import table

OFFICE = {"admin", "sys_admin", "digital_content_specialist"}
MANAGERS = {"admin", "sys_admin", "area_sales_manager", "field_sales_manager"}
ALLOWED = {"campaigns": OFFICE, "users": MANAGERS, "shops": OFFICE | MANAGERS | {"sales_distributor"}}


def next_number(prefix: str, codes) -> str:
    numbers = [int(code[len(prefix):]) for code in codes if code and re.fullmatch(re.escape(prefix) + r"\d+", code)]
    return f"{prefix}{max(numbers, default=0) + 1:06d}"


class Office:
    """Tables as dictionaries, changed by one call after another."""

    def __init__(self, staff, shops, campaigns):
        self.staff, self.shops = {s["id"]: dict(s) for s in staff}, {s["id"]: dict(s) for s in shops}
        self.campaigns, self.events, self.new = {c["campaign_id"]: c["status"] for c in campaigns}, [], 10**9

    def apply(self, call) -> str:
        route, actor, target, body = call["route"], self.staff.get(call["actor_id"]), call["target"], json.loads(call["body"])
        if route == "auth.login":
            found = [s["id"] for s in self.staff.values() if body["identifier"] in (s["username"], s["employee_id"])]
            self.events += [("login", min(found), None)] if found else []
            return "logged_in" if found else "unknown_user"
        if actor is None:
            return "unauthenticated"
        allowed = {"admin", "sys_admin"} if route == "users.purge" else ALLOWED[route.split(".")[0]]
        if route != "users.update_me" and actor["role"] not in allowed:
            return "forbidden"
        return getattr(self, route.replace(".", "_"))(call, actor, target, body)

    def users_create(self, call, actor, target, body):
        if actor["role"] in ("area_sales_manager", "field_sales_manager"):  # they may create field staff only
            return "forbidden"
        if any(s["username"] == body["username"] for s in self.staff.values()):
            return "duplicate_username"
        self.new += 1
        code = next_number("DCS-", [s["employee_id"] for s in self.staff.values()])
        self.staff[self.new] = {"id": self.new, "username": body["username"], "employee_id": code, "role": body["role"]}
        return "created"

    def users_update_me(self, call, actor, target, body):
        if body["display_name"] == actor["username"]:
            return "unchanged"
        if any(s["username"] == body["display_name"] for s in self.staff.values()):
            return "name_taken"
        actor["username"] = body["display_name"]
        return "renamed"

    def _remove(self, user):
        del self.staff[user]
        self.events = [e for e in self.events if e[1] != user]
        for shop in self.shops.values():
            if user in (shop["rep_id"], shop["created_by_rep_id"]):
                shop["rep_id"] = shop["created_by_rep_id"] = None

    def users_delete(self, call, actor, target, body):
        user = self.staff.get(int(target))
        if user is None:
            return "not_found"
        if user["role"] == "admin" or user["role"] == "sys_admin" and actor["role"] != "admin":
            return "forbidden"
        self._remove(user["id"])
        return "deleted"

    def users_purge(self, call, actor, target, body):
        for user in [s["id"] for s in self.staff.values() if s["role"] != "admin"]:
            self._remove(user)
        return "purged"

    def shops_create(self, call, actor, target, body):
        base, k, taken = slug_base(body["shop_name"]), 0, {s["qr_slug"] for s in self.shops.values()}
        while (slug := f"{base}-{k}" if k else base) in taken:
            k += 1
        rep = actor["id"] if actor["role"] == "sales_distributor" else None
        self.new += 1
        self.shops[self.new] = {"id": self.new, "shop_id": next_number("SHP-GEN-GEN-", [s["shop_id"] for s in self.shops.values()]), "qr_slug": slug,
                                "qr_identifier": None, "rep_id": rep, "created_by_rep_id": rep}
        self.events.append(("shop_registered", actor["id"], self.new))
        return "registered"

    def shops_map_qr(self, call, actor, target, body):
        if any(s["qr_identifier"] == body["qr_identifier"] for s in self.shops.values()):
            return "qr_in_use"
        if body["shop_id"] not in self.shops:
            return "shop_not_found"
        self.shops[body["shop_id"]]["qr_identifier"] = body["qr_identifier"]
        self.events.append(("qr_linked", actor["id"], body["shop_id"]))
        return "linked"

    def shops_delete(self, call, actor, target, body):
        shop = self.shops.get(int(target))
        if shop is None:
            return "not_found"
        if actor["role"] == "sales_distributor" and shop["created_by_rep_id"] != actor["id"]:
            return "forbidden"
        del self.shops[shop["id"]]
        self.events = [e for e in self.events if e[2] != shop["id"]]
        return "deleted"

    def campaigns_create(self, call, actor, target, body):
        if body["campaign_id"] in self.campaigns:
            return "duplicate_id"
        self.campaigns[body["campaign_id"]] = "active"
        return "created"

    def campaigns_update(self, call, actor, target, body):
        if target not in self.campaigns:
            return "not_found"
        self.campaigns[target] = body["status"]
        return "updated"

    def campaigns_expire(self, call, actor, target, body):
        if target not in self.campaigns:
            return "not_found"
        self.campaigns[target] = "expired"
        return "expired"

    def campaigns_delete(self, call, actor, target, body):
        if actor["role"] != "admin":
            return "forbidden"
        return "deleted" if self.campaigns.pop(target, None) else "not_found"


def busy_day(seed: int, n: int):
    """Few users, shops and names, so that most calls depend on earlier ones."""
    rng = random.Random(seed)
    roles = ["admin", "admin", "sys_admin", "area_sales_manager", "digital_content_specialist", "sales_distributor", "sales_distributor", "rep"]
    staff = [{"id": i + 1, "username": f"n{i}", "employee_id": f"DCS-{i + 1:06d}", "role": role} for i, role in enumerate(roles)]
    shops = [{"id": i + 1, "shop_id": f"SHP-GEN-GEN-{i + 1:06d}", "shop_name": "s", "owner_mobile": "1", "qr_slug": f"kiosk-{i}" if i else "kiosk",
              "qr_identifier": f"q{i}" if i % 2 else None, "rep_id": 6 + i % 2, "created_by_rep_id": 6 + i % 2} for i in range(6)]
    campaigns = [{"id": i + 1, "campaign_id": f"c{i}", "campaign_name": "c", "status": "active", "end_date": datetime(2025, 1, 1)} for i in range(3)]
    name = lambda: f"n{rng.randrange(12)}"
    bodies = {"auth.login": lambda: {"identifier": rng.choice([name(), f"DCS-{rng.randrange(1, 10):06d}"])}, "users.create": lambda: {"username": name(), "role": "digital_content_specialist"},
              "users.update_me": lambda: {"display_name": name()}, "users.delete": dict, "shops.create": lambda: {"shop_name": rng.choice(["Kiosk", "Kiosk 1", "Bar"]), "owner_mobile": "07", "nic_number": "1"},
              "shops.map_qr": lambda: {"shop_id": rng.randrange(1, 8), "qr_identifier": f"q{rng.randrange(8)}"}, "shops.delete": dict,
              "campaigns.create": lambda: {"campaign_id": f"c{rng.randrange(5)}", "campaign_name": "x", "start_date": "2024-01-01", "end_date": "2025-01-01"},
              "campaigns.update": lambda: {"status": rng.choice(["draft", "active"])}, "campaigns.expire": dict, "campaigns.delete": dict}
    rare = {"users.delete", "shops.delete", "campaigns.delete"}
    routes = [route for route in bodies for _ in range(1 if route in rare else 3)]
    calls = []
    for i in range(n):
        route = "users.purge" if seed == 2 and i == n * 3 // 4 else rng.choice(routes)
        kind = route.split(".")[0]
        calls.append({"request_id": 100 + i, "ts": datetime(2024, 1, 1) + timedelta(minutes=i // 2), "route": route, "actor_id": 1 if route == "users.purge" else rng.choice([1, 1, *range(2, 10)]),
                      "target": f"c{rng.randrange(5)}" if kind == "campaigns" else str(rng.randrange(3, 10)), "body": json.dumps(bodies.get(route, dict)())})
    return staff, shops, campaigns, calls


@pytest.mark.parametrize("seed", [1, 2])
def test_calls_equal_one_at_a_time(spark, seed):
    staff, shops, campaigns, calls = busy_day(seed, 28)
    office = Office(staff, shops, campaigns)
    want = {call["request_id"]: office.apply(call) for call in calls}
    stored = {"staff": staff, "shops": shops, "campaigns": campaigns}
    tables = Tables(**{name: table(spark, name, *stored.get(name, [])) for name in SNAPSHOT_SCHEMAS})
    shuffled = random.Random(0).sample(calls + calls[:5], len(calls) + 5)
    done = apply_api_requests(table(spark, "api_requests", *shuffled), tables)
    got = {r.request_id: r.outcome for r in done.outcomes.collect()}
    assert {k: (got[k], v) for k, v in want.items() if got[k] != v} == {} and len(got) == len(want)
    assert sorted((s.username, s.employee_id) for s in done.tables.staff.collect()) == sorted((s["username"], s["employee_id"]) for s in office.staff.values())
    fields = ("shop_id", "qr_slug", "qr_identifier", "rep_id")
    assert sorted(map(repr, ([s[f] for f in fields] for s in done.tables.shops.collect()))) == sorted(repr([s[f] for f in fields]) for s in office.shops.values())
    assert {c.campaign_id: c.status for c in done.tables.campaigns.collect()} == office.campaigns
    assert collections.Counter((e.action, e.user_id) for e in done.tables.activity_logs.collect()) == collections.Counter(e[:2] for e in office.events)


def test_calls_on_campaigns_and_users_are_handled_at_the_same_time(spark, monkeypatch):
    meet = threading.Barrier(2, timeout=120)  # breaks if either handler waits for the other to end
    for module, name in ((campaign_admin, "create_campaigns"), (staff_admin, "create_staff")):
        handler = getattr(module, name)
        monkeypatch.setattr(module, name, lambda *args, handler=handler: (meet.wait(), handler(*args))[1])
    staff, shops, campaigns, _ = busy_day(1, 0)
    bodies = {"users.create": {"username": "new", "role": "digital_content_specialist"},
              "campaigns.create": {"campaign_id": "new", "campaign_name": "x", "start_date": "2024-01-01", "end_date": "2025-01-01"}}
    calls = [{"request_id": i, "ts": datetime(2024, 1, 1), "route": route, "actor_id": 1, "body": json.dumps(body)} for i, (route, body) in enumerate(bodies.items())]
    stored = {"staff": staff, "shops": shops, "campaigns": campaigns}
    tables = Tables(**{name: table(spark, name, *stored.get(name, [])) for name in SNAPSHOT_SCHEMAS})
    done = apply_api_requests(table(spark, "api_requests", *calls), tables)
    assert [r.outcome for r in done.outcomes.collect()] == ["created", "created"]
