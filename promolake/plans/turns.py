"""Which back-office calls may be applied together.

Calls apply one after another, but most have nothing to do with each other.
Each call is described by the things it depends on: its actor, a user name, a
shop, a QR identifier, a campaign. A call waits for an earlier one if both
touch the same thing and one of them changes it. All calls that wait for none
make a turn; they are applied as sets, route by route. Then comes the next.

Within a route, set-based jobs already let the first of several calls win.
There only something that is given up, such as an old name, makes others wait.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolake.functions.locations import location_prefix
from promolake.operators.campaign_admin import seq
from promolake.operators.identifiers import slug_base, slug_family
from promolake.operators.requests import body_field
from promolake.operators.views import audit_access
from promolake.sources.tables import Tables

DIGITS = r"([0-9]{1,18})$"


def _things(calls: DataFrame, kind: str, value: Column | str, changes: bool = False, gives_up: bool = False) -> DataFrame:
    """One thing of each call; ``gives_up`` if another call of the same route may take it afterwards."""
    value = F.col(value) if isinstance(value, str) else value
    return (calls.select("request_id", "ts", "route", F.lit(kind).alias("kind"), value.cast("string").alias("value"),
                         (F.lit(changes) & F.col("may")).alias("changes"), (F.lit(gives_up) & F.col("may")).alias("gives_up"))
            .where(F.col("value").isNotNull() & (F.col("value") != "")))


def highest_named(calls: DataFrame) -> int:
    """The highest id of a user or shop that any call names; new rows get ids beyond it, so that no call meets them by chance."""
    ids = F.array("actor_id", F.col("target").try_cast("long"), body_field("shop_id").try_cast("long"))
    return calls.select(F.explode(ids).alias("id")).where(F.col("id") < 2**62).agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]


def _last_numbers(rows: DataFrame, code: str, doomed: DataFrame) -> DataFrame:
    """(id, series) of the rows that calls may delete and whose number could then be given out again."""
    numbered = (rows.select("id", F.regexp_replace(code, DIGITS, "").alias("series"), F.regexp_extract(code, DIGITS, 1).try_cast("long").alias("number"))
                .where("number is not null").join(doomed.select("id", F.lit(True).alias("doomed")), "id", "left"))
    staying = numbered.groupBy("series").agg(F.max(F.when(F.col("doomed").isNull(), F.col("number"))).alias("top"))
    return numbered.where("doomed").join(staying, "series").where("top is null or number > top").select("id", "series")


def touched(calls: DataFrame, tables: Tables, settle: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(request_id, ts, route, kind, value, changes, gives_up): what every call depends on.

    ``settle`` writes a frame and reads it back.
    """
    # No call changes a role, so one that its actor's role forbids changes nothing, whenever it comes.
    allowed = audit_access(calls, tables.staff).where("decision = 'allowed'").select("request_id", F.lit(True).alias("may"))
    calls = settle(calls.join(allowed, "request_id", "left").withColumn("may", F.coalesce("may", F.lit(False))))

    def of(*routes: str) -> DataFrame:
        return calls.where(F.col("route").isin(*routes))

    number = F.col("target").try_cast("long")
    deletions, drops = of("users.delete").withColumn("id", number), of("shops.delete").withColumn("id", number)
    renames = of("users.update_me").withColumn("id", F.col("actor_id"))
    links = of("shops.map_qr").withColumn("id", body_field("shop_id").try_cast("long"))
    created, shops = of("users.create"), of("shops.create")

    # Every name that a user has or asks for, and every identifier of a shop: any of them may be given up.
    names = (tables.staff.select("id", F.explode(F.array("username", "employee_id")).alias("name"))
             .union(renames.select("id", body_field("display_name"))).where("name is not null").distinct())
    codes = (tables.shops.select("id", F.col("qr_identifier").alias("code"))
             .union(links.select("id", body_field("qr_identifier"))).where("code is not null").distinct())
    leaving = deletions.where("may").select("id").distinct()
    closing = drops.where("may").select("id").distinct()
    parts = [
        _things(calls, "user", "actor_id"),
        _things(deletions, "user", "id", changes=True),
        _things(of("users.permissions"), "user", number),
        _things(of("auth.login"), "name", body_field("identifier")),
        _things(created, "name", body_field("username"), changes=True),
        _things(renames, "name", body_field("display_name"), changes=True),
        _things(renames.join(names, "id").where(~F.col("name").eqNullSafe(body_field("display_name"))), "name", "name", changes=True, gives_up=True),
        _things(deletions.join(names, "id"), "name", "name", changes=True),
        _things(created, "staff number", F.lit("any"), changes=True),
        _things(deletions.join(_last_numbers(tables.staff, "employee_id", leaving), "id"), "staff number", F.lit("any"), changes=True),
        _things(links, "shop", "id"),
        _things(drops, "shop", "id", changes=True),
        _things(links, "code", body_field("qr_identifier"), changes=True),
        _things(links.join(codes, "id").where(~F.col("code").eqNullSafe(body_field("qr_identifier"))), "code", "code", changes=True, gives_up=True),
        _things(drops.join(codes, "id"), "code", "code", changes=True),
        _things(shops, "slug", F.concat(F.lit("/"), slug_family(slug_base(body_field("shop_name")))), changes=True),
        _things(drops.join(tables.shops.select("id", "qr_slug"), "id"), "slug", F.concat(F.lit("/"), slug_family("qr_slug")), changes=True),
        _things(shops, "shop number", F.concat(F.lit("SHP-"), location_prefix(body_field("province"), body_field("region")), F.lit("-")), changes=True),
        _things(drops.join(_last_numbers(tables.shops, "shop_id", closing), "id"), "shop number", "series", changes=True),
        _things(of("campaigns.create"), "campaign", body_field("campaign_id"), changes=True),
        _things(of("campaigns.update", "campaigns.expire", "campaigns.delete"), "campaign", "target", changes=True),
        # A purge changes every user: nothing passes it.
        _things(of("users.purge"), "everyone", F.lit("any"), changes=True),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    if not of("users.purge").where("may").isEmpty():
        out = out.unionByName(_things(calls.where("route != 'users.purge'"), "everyone", F.lit("any")))
    return out


def _after(things: DataFrame, others: DataFrame, any_route: bool) -> DataFrame:
    """(request_id) of calls that touch a thing after a call among ``others``, if either changes it.

    Of the same route only what is given up counts, unless ``any_route``. The
    first of ``others`` of each route says enough about all, so a thing that
    many calls share is never paired up.
    """
    firsts = (others.groupBy("kind", "value", "route")
              .agg(F.min(seq()).alias("any"), F.min(F.when(F.col("changes"), seq())).alias("change"), F.min(F.when(F.col("gives_up"), seq())).alias("give_up"))
              .groupBy("kind", "value").agg(F.collect_list(F.struct("route", "any", "change", "give_up")).alias("firsts")))

    def earlier(first: Column) -> Column:
        changed = (first["change"] < seq()) | (F.col("changes") & (first["any"] < seq()))
        given_up = (first["give_up"] < seq()) | (F.col("gives_up") & (first["any"] < seq()))
        other = F.lit(any_route) | (first["route"] != F.col("route"))
        return F.coalesce(F.when(other, changed).otherwise(given_up), F.lit(False))

    return things.join(firsts, ["kind", "value"]).where(F.exists("firsts", earlier)).select("request_id").distinct()


def waiting(things: DataFrame, settle: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(request_id) of the calls that must wait for an earlier one among ``things``.

    A call that waits also holds back later ones of its own route that touch
    the same things. ``settle`` writes a frame and reads it back.
    """
    late = settle(_after(things, things, any_route=False))
    held = late
    while not held.isEmpty():
        held = settle(_after(things, things.join(held, "request_id", "left_semi"), any_route=True).join(late, "request_id", "left_anti"))
        late = late.union(held)
    return late
