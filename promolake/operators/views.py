"""Listings, lookups, visibility scopes, searches and audit joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolake.functions import roles
from promolake.functions.times import DEFAULT_AS_OF, ntz
from promolake.operators.ranking import with_position, with_small_position


def _missing(c: Column) -> Column:
    return c.isNull() | (c == "")


# ---------------------------------------------------------------- listings

def list_campaigns(campaigns: DataFrame) -> DataFrame:
    """All campaigns, newest first (NULL created_at first, ties by campaign_id)."""
    order = [F.col("created_at").desc_nulls_first(), F.col("campaign_id").asc(), F.col("id").asc()]
    cols = ["id", "campaign_id", "campaign_name", "status", "start_date", "end_date", "created_at"]
    return with_small_position(campaigns.select(*cols), order).select("position", *cols)


def active_campaigns(campaigns: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Campaigns open for claims at ``as_of``: status 'active' and end_date > as_of.

    start_date is ignored, so campaigns not yet started are listed.
    """
    order = [F.col("created_at").desc_nulls_first(), F.col("campaign_id").asc(), F.col("id").asc()]
    cols = ["id", "campaign_id", "campaign_name", "start_date", "end_date", "created_at"]
    live = campaigns.filter((F.col("status") == "active") & (F.col("end_date") > ntz(as_of)))
    return with_small_position(live.select(*cols), order).select("position", *cols)


def list_sms_logs(sms_logs: DataFrame) -> DataFrame:
    """The message log newest first, numbered without gaps."""
    order = [F.col("created_at").desc_nulls_first(), F.col("id").asc()]
    out = with_position(sms_logs, order)
    return out.select("position", "id", "recipient_mobile", "message", "sms_type", "related_id",
                      "status", "created_at")


def activity_feed(activity_logs: DataFrame, staff: DataFrame, shops: DataFrame) -> DataFrame:
    """Audit trail with the actor's username and the shop's key and name, newest first.

    Logs join users and shops by integer id; unmatched rows keep NULLs.
    """
    users = staff.select(F.col("id").alias("__uid"), F.col("username").alias("performed_by"))
    shop_names = shops.select(F.col("id").alias("__sid"), F.col("shop_id").alias("shop_key"),
                              "shop_name")
    joined = (activity_logs
              .join(users, activity_logs["user_id"] == users["__uid"], "left")
              .join(shop_names, activity_logs["shop_id"] == shop_names["__sid"], "left")
              .select("id", "action", "detail", "created_at", "performed_by",
                      F.col("shop_key").alias("shop_id"), "shop_name"))
    order = [F.col("created_at").desc_nulls_first(), F.col("id").asc()]
    out = with_position(joined, order)
    return out.select("position", "id", "action", "detail", "created_at", "performed_by",
                      "shop_id", "shop_name")


def registration_log(shops: DataFrame, staff: DataFrame) -> DataFrame:
    """Every shop with the username and id of the staff member who registered it."""
    reps = staff.select(F.col("id").alias("__rid"), F.col("username").alias("rep_name"))
    j = shops.join(reps, shops["created_by_rep_id"] == reps["__rid"], "left")
    return j.select("id", "shop_id", "shop_name", "owner_mobile", "nic_number", "qr_slug",
                    "qr_identifier", "created_at", "rep_name", F.col("__rid").alias("rep_id"))


def user_profiles(staff: DataFrame, keys: DataFrame) -> DataFrame:
    """Public profile columns of the staff whose ids appear in ``keys.id``."""
    cols = ["id", "username", "employee_id", "role", "province", "region", "area",
            "permissions", "created_at"]
    return staff.select(*cols).join(keys.select("id").distinct(), "id", "left_semi")


# ---------------------------------------------------------------- lookups

def lookup_campaigns(campaigns: DataFrame, keys: DataFrame) -> DataFrame:
    """Resolve requested campaign ids (``keys.key``) to campaigns, flagging unknown ones."""
    c = campaigns.select(F.col("campaign_id").alias("key"), "id", "campaign_name", "status",
                         "end_date")
    j = keys.select("key").distinct().join(c, "key", "left")
    return j.select("key", F.col("id").isNotNull().alias("found"), "id", "campaign_name",
                    "status", "end_date")


def lookup_shops(shops: DataFrame, keys: DataFrame) -> DataFrame:
    """Resolve scanned slugs (``keys.key``) to shops by exact qr_slug, flagging unknown ones."""
    s = shops.select(F.col("qr_slug").alias("key"), "id", "shop_id", "shop_name")
    j = keys.select("key").distinct().join(s, "key", "left")
    return j.select("key", F.col("id").isNotNull().alias("found"), "id", "shop_id", "shop_name")


# ---------------------------------------------------------------- scopes

_PLACES = ["province", "region", "area"]


def shops_in_scope(shops: DataFrame, viewers: DataFrame) -> DataFrame:
    """(viewer_id, shop id) pairs a sales distributor may see.

    Each non-missing place of the viewer must equal the shop's exactly; a
    viewer with no place sees nothing. One equi-join per pattern of present
    places (at most seven), unioned, so no pair is ever tested twice.
    """
    v = viewers.filter(F.col("role") == "sales_distributor").select(
        F.col("id").alias("viewer_id"), *_PLACES)
    present = {p: ~_missing(F.col(p)) for p in _PLACES}
    out = None
    for mask in range(1, 8):
        used = [p for i, p in enumerate(_PLACES) if mask & (1 << i)]
        cond = None
        for p in _PLACES:
            c = present[p] if p in used else ~present[p]
            cond = c if cond is None else cond & c
        part_v = v.filter(cond).select("viewer_id", *used)
        part = part_v.join(shops.select(F.col("id").alias("shop_id"), *used), used)
        part = part.select("viewer_id", "shop_id")
        out = part if out is None else out.unionByName(part)
    return out


def users_in_scope(staff: DataFrame) -> DataFrame:
    """(viewer_id, user_id) pairs a sales manager may list.

    Area managers: field managers and distributors of their province. Field
    managers: distributors of their province and region. NULL matches nothing.
    """
    s = staff.select("id", "role", "province", "region")
    area = s.filter(F.col("role") == "area_sales_manager").select(
        F.col("id").alias("viewer_id"), "province")
    field = s.filter(F.col("role") == "field_sales_manager").select(
        F.col("id").alias("viewer_id"), "province", "region")
    area_pairs = area.join(
        s.filter(F.col("role").isin("field_sales_manager", "sales_distributor"))
        .select(F.col("id").alias("user_id"), "province"), "province")
    field_pairs = field.join(
        s.filter(F.col("role") == "sales_distributor")
        .select(F.col("id").alias("user_id"), "province", "region"), ["province", "region"])
    return (area_pairs.select("viewer_id", "user_id")
            .unionByName(field_pairs.select("viewer_id", "user_id")))


def _territory_path() -> Column:
    parts = [F.when(~_missing(F.col(p)), F.col(p)) for p in _PLACES]
    joined = F.concat_ws(" › ", *parts)
    return F.when(joined == "", F.lit("—")).otherwise(joined)


def team_roster(staff: DataFrame) -> DataFrame:
    """Each sales manager's field team with role label, territory path and team size."""
    pairs = users_in_scope(staff).filter(F.col("viewer_id") != F.col("user_id"))
    members = staff.filter(F.col("role").isin("area_sales_manager", "field_sales_manager",
                                              "sales_distributor")).select(
        F.col("id").alias("user_id"), "role", *_PLACES)
    j = pairs.join(members, "user_id")
    sizes = j.groupBy("viewer_id").agg(F.count(F.lit(1)).alias("team_size"))
    return j.join(sizes, "viewer_id").select(
        F.col("viewer_id").alias("manager_id"), F.col("user_id").alias("member_id"),
        roles.role_label("role").alias("role_label"), _territory_path().alias("territory"),
        "team_size")


def search_team(staff: DataFrame, text: str = "ka") -> DataFrame:
    """Roster pairs whose member text (username, employee id, places) contains ``text``."""
    pairs = team_roster(staff).select("manager_id", "member_id")
    hay = staff.select(F.col("id").alias("member_id"),
                       F.lower(F.concat_ws("", "username", "employee_id", *_PLACES)).alias("__hay"))
    needle = text.lower()
    return (pairs.join(hay, "member_id")
            .filter(F.col("__hay").contains(needle))
            .select("manager_id", "member_id"))


def search_shops(shops: DataFrame, text: str = "mart") -> DataFrame:
    """Shops whose label 'name (shop id)' contains ``text``, ignoring case."""
    label = F.concat(F.col("shop_name"), F.lit(" ("), F.col("shop_id"), F.lit(")"))
    return (shops.select("id", label.alias("label"))
            .filter(F.lower(F.col("label")).contains(text.lower())))


# ---------------------------------------------------------------- identity and access

def resolve_identity(identifiers: DataFrame, staff: DataFrame) -> DataFrame:
    """Match ``identifier`` to the lowest staff id with that username or employee id.

    Both keys are unpivoted into one (key, id) table and equi-joined, so the
    OR condition never becomes a nested-loop join.
    """
    keys = (staff.select(F.col("username").alias("__key"), "id", F.lit(1).alias("__by"))
            .unionByName(staff.select(F.col("employee_id").alias("__key"), "id",
                                      F.lit(2).alias("__by")))
            .filter(F.col("__key").isNotNull() & (F.col("__key") != "")))
    best = keys.groupBy("__key").agg(F.min("id").alias("user_id"))
    by_name = staff.select(F.col("id").alias("user_id"), F.col("username").alias("__uname"))
    j = (identifiers.join(best, identifiers["identifier"] == best["__key"], "left")
         .join(by_name, "user_id", "left"))
    matched = F.when(F.col("user_id").isNull(), F.lit(None).cast("string")).when(
        F.col("__uname") == F.col("identifier"), F.lit("username")).otherwise(F.lit("employee_id"))
    return j.select(*identifiers.columns, "user_id", matched.alias("matched_by"))


def audit_access(requests: DataFrame, staff: DataFrame) -> DataFrame:
    """Label each back-office call 'allowed', 'unauthenticated' or 'forbidden'.

    The route/role table is fixed (13 routes × 11 roles at most) and broadcast.
    """
    spark = requests.sparkSession
    acl = roles.route_access_table(spark)
    public = acl.filter("public").select(F.col("route").alias("__proute"))
    allowed = acl.filter(~F.col("public")).select(
        F.col("route").alias("__aroute"), F.col("role").alias("__arole"), F.lit(True).alias("__ok"))
    actors = staff.select(F.col("id").alias("__aid"), F.col("role").alias("actor_role"))
    j = (requests.join(actors, requests["actor_id"] == actors["__aid"], "left")
         .join(F.broadcast(public), requests["route"] == F.col("__proute"), "left")
         .join(F.broadcast(allowed), (requests["route"] == F.col("__aroute"))
               & (F.col("actor_role") == F.col("__arole")), "left"))
    decision = (F.when(F.col("__proute").isNotNull(), F.lit("allowed"))
                .when(F.col("__aid").isNull(), F.lit("unauthenticated"))
                .when(F.col("__ok"), F.lit("allowed"))
                .otherwise(F.lit("forbidden")))
    return j.select("request_id", "route", "actor_role", decision.alias("decision"))


# ---------------------------------------------------------------- territories

def flatten_territories(territories: DataFrame) -> DataFrame:
    """One row per (province, region, area) of the place tree; duplicates collapse."""
    return (territories.select("province", "region", F.explode("areas").alias("area"))
            .dropDuplicates(["province", "region", "area"]))


def validate_territories(shops: DataFrame, territories: DataFrame) -> DataFrame:
    """Shops whose place is not a path of the tree, with the first failing level.

    The tree is fixed and small (a few hundred areas), so its three levels
    are broadcast.
    """
    areas = flatten_territories(territories)
    # From the tree itself: a region without areas is a region all the same.
    provinces = territories.select(F.col("province").alias("__p")).distinct().withColumn("__pok", F.lit(True))
    regions = territories.select(F.col("province").alias("__p2"), F.col("region").alias("__r2")) \
        .distinct().withColumn("__rok", F.lit(True))
    paths = areas.select(F.col("province").alias("__p3"), F.col("region").alias("__r3"),
                         F.col("area").alias("__a3")).withColumn("__aok", F.lit(True))
    s = shops.select("id", "shop_id", *_PLACES)
    j = (s.join(F.broadcast(provinces), s["province"] == F.col("__p"), "left")
         .join(F.broadcast(regions), (s["province"] == F.col("__p2")) & (s["region"] == F.col("__r2")), "left")
         .join(F.broadcast(paths), (s["province"] == F.col("__p3")) & (s["region"] == F.col("__r3"))
               & (s["area"] == F.col("__a3")), "left"))
    level = (F.when(F.col("__pok").isNull(), F.lit("province"))
             .when(F.col("__rok").isNull(), F.lit("region"))
             .when(F.col("__aok").isNull(), F.lit("area")))
    return j.select("id", "shop_id", level.alias("failed_level")).filter(F.col("failed_level").isNotNull())
