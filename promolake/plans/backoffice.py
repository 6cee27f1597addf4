"""Apply the whole back-office feed: each call routed to its handler.

The result is that of one call at a time in (ts, request_id) order, each
seeing all changes by earlier ones. Calls that do not depend on each other
are applied together in turns (see ``turns``). In a turn, the handlers of
campaigns, users and shops run at the same time; those of one kind run route
by route, each against the tables the previous handler produced. Access is
judged on the staff of the turn, so a call its route does not allow gets
'forbidden' or 'unauthenticated' and changes nothing.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolake.operators import campaign_admin, messages, shop_admin, staff_admin
from promolake.operators.ranking import max_value
from promolake.operators.requests import distinct_requests
from promolake.operators.views import audit_access
from promolake.plans.turns import highest_named, touched, waiting
from promolake.session import join_path, new_work_dir, together
from promolake.sources.tables import Tables


@dataclass
class BackOfficeResult:
    outcomes: DataFrame  # request_id, route, outcome
    tables: Tables
    events: DataFrame    # activity events of logins, registrations and links
    outbox: DataFrame    # shop registration messages


# Each handler's new version of a dimension table (campaigns, staff, shops) is
# written before the next handler reads it. The fact tables (vouchers,
# redemptions, activity_logs) are only filtered or appended to by a few
# handlers, so their plans stay shallow and are never rewritten in full
# between handlers.


class Settler:
    """Writes table versions to a run folder and reads them back.

    Each handler reads the previous handler's tables several times; without
    cutting the lineage the plans would nest handler after handler. Writing
    Parquet under the session's checkpoint root computes each version once
    (a reliable ``checkpoint()`` would compute it twice) and survives lost
    executors. Several threads may write at the same time.
    """

    def __init__(self, spark, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_work_dir(spark, "office")
        self.steps = itertools.count(1)

    def frame(self, df: DataFrame) -> DataFrame:
        path = join_path(self.folder, f"step-{next(self.steps):03d}")
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def frames(self, *dfs: DataFrame) -> list[DataFrame]:
        """Several frames, written at the same time."""
        return together(self.spark, *(partial(self.frame, df) for df in dfs))


def _tag(df: DataFrame, route: str) -> DataFrame:
    return df.select("request_id", F.lit(route).alias("route"), "outcome")


def apply_api_requests(api_requests: DataFrame, tables: Tables, enforce_route_roles: bool = True,
                       folder: str | None = None) -> BackOfficeResult:
    """Apply every call in time order; intermediate table versions go to ``folder`` (a new run folder by default)."""
    spark = api_requests.sparkSession
    settle = Settler(spark, folder)
    left = settle.frame(distinct_requests(api_requests))
    things = settle.frame(touched(left, tables, settle.frame))
    named = highest_named(left)
    turns, reports = [], []
    upcoming = _next_turn(left, things, settle)
    while upcoming:
        calls, left, things = upcoming
        # Which calls come next does not depend on what this turn changes, and no turn needs the reports of the one before.
        turn, upcoming, *reported = together(
            spark, partial(_apply_turn, calls, tables, settle, named, enforce_route_roles),
            lambda: None if left.isEmpty() else _next_turn(left, things, settle), *(turn.report for turn in turns[-1:]))
        turns.append(turn)
        reports += reported
        tables = turn.tables
    reports.append(turns[-1].report())

    activity, log = tables.activity_logs, None
    for turn, (_, events, _) in zip(turns, reports):
        for cut in turn.cuts:
            activity, log = cut(activity), None if log is None else cut(log)
        log = events if log is None else log.unionByName(events)
    outcomes, events, outbox = (reduce(DataFrame.unionByName, frames) for frames in zip(*reports))
    return BackOfficeResult(outcomes=outcomes, tables=tables.replace(activity_logs=messages.append_activity(log, activity)),
                            events=events, outbox=outbox)


def _next_turn(left: DataFrame, things: DataFrame, settle: Settler) -> list[DataFrame]:
    """The calls that wait for none of the others, the other calls, and what those depend on."""
    later = waiting(things, settle.frame)
    return settle.frames(left.join(later, "request_id", "left_anti"), left.join(later, "request_id", "left_semi"),
                         things.join(later, "request_id", "left_semi"))


def _campaign_calls(reqs: DataFrame, routes: set, t: Tables, settle: Settler) -> tuple[Tables, list[DataFrame]]:
    """Tables after the calls on campaigns, and their outcomes."""
    parts = []
    if "campaigns.create" in routes:
        created = campaign_admin.create_campaigns(reqs, t.campaigns)
        parts.append(_tag(created.outcomes, "campaigns.create"))
        t = t.replace(campaigns=settle.frame(created.campaigns()))
    if "campaigns.update" in routes:
        patched = campaign_admin.patch_campaigns(reqs, t.campaigns)
        parts.append(_tag(patched.outcomes, "campaigns.update"))
        t = t.replace(campaigns=settle.frame(patched.campaigns))
    if "campaigns.expire" in routes:
        expired = campaign_admin.expire_campaigns(reqs, t.campaigns, t.vouchers)
        parts.append(_tag(expired.outcomes, "campaigns.expire"))
        t = t.replace(campaigns=settle.frame(expired.campaigns), vouchers=expired.vouchers)
    if "campaigns.delete" in routes:
        deleted = campaign_admin.delete_campaigns(reqs, t.staff, t.campaigns, t.vouchers, t.redemptions)
        parts.append(_tag(deleted.outcomes, "campaigns.delete"))
        deleted = replace(deleted, deleted=settle.frame(deleted.deleted))
        t = t.replace(campaigns=settle.frame(deleted.campaigns()), vouchers=deleted.vouchers(), redemptions=deleted.redemptions())
    return t, parts


def _staff_calls(reqs: DataFrame, routes: set, t: Tables, settle: Settler, named: int) -> tuple[DataFrame, list, list[DataFrame]]:
    """Staff after the calls on users, the removals that other tables must follow, and the outcomes."""
    parts, removals, staff = [], [], t.staff
    if "users.create" in routes:
        made = staff_admin.create_staff(reqs, staff)
        parts.append(_tag(made.outcomes, "users.create"))
        staff = settle.frame(made.staff(max(named, max_value(staff, "id")) + 1))
    if "users.update_me" in routes:
        renamed = staff_admin.rename_staff(reqs, staff)
        parts.append(_tag(renamed.outcomes, "users.update_me"))
        staff = settle.frame(renamed.staff)
    if "users.permissions" in routes:
        perms = staff_admin.set_permissions(reqs, staff)
        parts.append(_tag(perms.outcomes, "users.permissions"))
        staff = settle.frame(perms.staff)
    if "users.delete" in routes:
        removed = staff_admin.delete_staff(reqs, staff, t.activity_logs, t.shops)
        parts.append(_tag(removed.outcomes, "users.delete"))
        removals.append(replace(removed, removed=settle.frame(removed.removed)))
        staff = settle.frame(removals[-1].staff())
    if "users.purge" in routes:
        purge = staff_admin.purge_non_admins(staff, t.activity_logs, t.shops)
        parts.append(reqs.filter(F.col("route") == "users.purge").select("request_id", "route", F.lit("purged").alias("outcome")))
        removals.append(purge)
        staff = settle.frame(purge.staff())
    return staff, removals, parts


@dataclass
class _ShopCalls:
    shops: DataFrame
    outcomes: list[DataFrame]
    events: list[DataFrame]
    registered: DataFrame | None = None  # new shops
    dropped: shop_admin.DeleteShopsResult | None = None


def _shop_calls(reqs: DataFrame, routes: set, t: Tables, settle: Settler, named: int) -> _ShopCalls:
    """Shops after the calls on them, with outcomes and events."""
    done = _ShopCalls(t.shops, [], [])
    if "shops.create" in routes:
        registered = shop_admin.register_shops(reqs, done.shops, t.staff)
        done.outcomes.append(_tag(registered.outcomes, "shops.create"))
        done.registered = settle.frame(registered.new_shops(max(named, max_value(done.shops, "id")) + 1))
        done.events.append(messages.registration_events(None, done.registered))
        done.shops = settle.frame(done.shops.unionByName(done.registered.select(*done.shops.columns)))
    if "shops.map_qr" in routes:
        linked = shop_admin.link_qr_codes(reqs, done.shops)
        done.outcomes.append(_tag(linked.outcomes, "shops.map_qr"))
        done.events.append(messages.link_events(linked, done.shops))
        done.shops = settle.frame(linked.shops())
    if "shops.delete" in routes:
        dropped = shop_admin.delete_shops(reqs, t.staff, done.shops, t.activity_logs, t.redemptions)
        done.outcomes.append(_tag(dropped.outcomes, "shops.delete"))
        done.dropped = replace(dropped, deleted=settle.frame(dropped.deleted))
        done.shops = settle.frame(done.dropped.shops())
    return done


@dataclass
class _Turn:
    tables: Tables                                         # activity rows are left as they were
    cuts: list[Callable[[DataFrame], DataFrame]]           # each drops the activity rows of removed users or shops
    report: Callable[[], tuple[DataFrame, DataFrame, DataFrame]]  # writes outcomes, events and outbox


def _apply_turn(reqs: DataFrame, tables: Tables, settle: Settler, named: int, enforce_route_roles: bool) -> _Turn:
    """Apply calls that do not depend on each other: those on campaigns, users and shops at the same time, each route by route."""
    spark = reqs.sparkSession
    parts = []
    if enforce_route_roles:
        access = settle.frame(audit_access(reqs, tables.staff))
        parts.append(access.filter(F.col("decision") != "allowed").select(
            "request_id", "route", F.col("decision").alias("outcome")))
        reqs = settle.frame(reqs.join(access.filter(F.col("decision") == "allowed").select("request_id"),
                                      "request_id", "left_semi"))
    # One small aggregate tells which handlers have work at all.
    routes = {r[0] for r in reqs.select("route").distinct().collect()}

    logins, (t, campaign_parts), (staff, removals, staff_parts), shop = together(
        spark, lambda: settle.frame(messages.login_events(reqs, tables.staff)),
        lambda: _campaign_calls(reqs, routes, tables, settle),
        lambda: _staff_calls(reqs, routes, tables, settle, named),
        lambda: _shop_calls(reqs, routes, tables, settle, named))

    login_all = reqs.filter(F.col("route") == "auth.login").select("request_id")
    parts.append(login_all.join(logins.select("request_id", F.lit("logged_in").alias("outcome")),
                                "request_id", "left")
                 .select("request_id", F.lit("auth.login").alias("route"),
                         F.coalesce("outcome", F.lit("unknown_user")).alias("outcome")))
    handled = {"auth.login", "campaigns.create", "campaigns.update", "campaigns.expire",
               "campaigns.delete", "users.create", "users.update_me", "users.permissions",
               "users.delete", "users.purge", "shops.create", "shops.map_qr", "shops.delete"}
    parts.append(reqs.filter(~F.col("route").isin(*handled)).select(
        "request_id", "route", F.lit("unknown_route").alias("outcome")))

    # Removed users and shops take their rows of other tables with them.
    shops, redemptions = shop.shops, t.redemptions
    gone = [*removals, *([shop.dropped] if shop.dropped is not None else [])]
    cuts = [lambda rows, removal=removal: replace(removal, activity_before=rows).activity_logs() for removal in gone]
    if removals:
        for removal in removals:
            shops = replace(removal, shops_before=shops).shops()
        shops = settle.frame(shops)
    if shop.dropped is not None:
        redemptions = replace(shop.dropped, redemptions_before=redemptions).redemptions()

    def report() -> tuple[DataFrame, DataFrame, DataFrame]:
        events = reduce(DataFrame.unionByName, [logins, *shop.events]).select(*messages.EVENT_COLUMNS)
        if shop.registered is not None:
            outbox = messages.registration_messages(shop.registered)
        else:
            outbox = spark.createDataFrame(
                [], "request_id long, sms_type string, recipient string, related_id string, message string")
        groups = [reduce(DataFrame.unionByName, group) for group in (parts, campaign_parts, staff_parts, shop.outcomes) if group]
        events, outbox, *outcomes = settle.frames(events, outbox, *groups)
        return reduce(DataFrame.unionByName, outcomes), events, outbox

    return _Turn(t.replace(staff=staff, shops=shops, redemptions=redemptions), cuts, report)
