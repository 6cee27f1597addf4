"""Staff account administration as bulk jobs over back-office requests."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolake.functions import roles
from promolake.operators.campaign_admin import actor_roles, seq, first_per_key
from promolake.operators.identifiers import assign_employee_ids
from promolake.operators.ranking import max_value, with_position
from promolake.operators.requests import blank, body_field, body_is_object, route_requests


def _actors(requests: DataFrame, staff: DataFrame) -> DataFrame:
    a = staff.select(F.col("id").alias("__aid"), F.col("role").alias("actor_role"),
                     F.col("province").alias("actor_province"), F.col("region").alias("actor_region"))
    return requests.join(a, requests["actor_id"] == F.col("__aid"), "left").drop("__aid")


def sorted_json_object(text) -> F.Column:
    """JSON object text with keys sorted (NULL unless ``text`` is a JSON object)."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(F.json_object_keys(c).isNotNull(), F.to_json(F.try_parse_json(c)))


# ---------------------------------------------------------------- create

@dataclass
class CreateStaffResult:
    outcomes: DataFrame   # request_id, outcome, employee_id, province, region
    created: DataFrame
    staff_before: DataFrame

    def staff(self, first_id: int | None = None) -> DataFrame:
        base = max_value(self.staff_before, "id") if first_id is None else first_id - 1
        rows = with_position(self.created, [F.col("ts").asc(), F.col("request_id").asc()], name="__pos")
        new = rows.select((F.lit(base) + F.col("__pos")).alias("id"), "username", "employee_id", "role",
                          "province", "region", "area", "permissions", F.col("ts").alias("created_at"))
        return self.staff_before.unionByName(new)


def create_staff(api_requests: DataFrame, staff: DataFrame) -> CreateStaffResult:
    """missing_fields → invalid_role → forbidden → duplicate_username → created.

    Area managers may create field managers and distributors in their own
    province; field managers create distributors in their province and region.
    """
    reqs = _actors(route_requests(api_requests, "users.create"), staff).select(
        "request_id", "ts", "actor_id", "actor_role", "actor_province", "actor_region",
        body_field("username").alias("username"), body_field("role").alias("role"),
        body_field("province").alias("__b_province"), body_field("region").alias("__b_region"),
        body_field("area").alias("__b_area"), body_field("permissions").alias("__b_permissions"))
    missing = blank(F.col("username")) | blank(F.col("role"))
    invalid = ~roles.is_current_role("role")
    ar = F.col("actor_role")
    forbidden = (((ar == "area_sales_manager") & ~F.col("role").isin(roles.CREATABLE_BY["area_sales_manager"]))
                 | ((ar == "field_sales_manager") & ~F.col("role").isin(roles.CREATABLE_BY["field_sales_manager"])))
    forbidden = F.coalesce(forbidden, F.lit(False))
    stored = staff.select(F.col("username").alias("__taken")).distinct()
    reqs = reqs.join(stored, F.col("username") == F.col("__taken"), "left")
    stage = (F.when(missing, F.lit("missing_fields")).when(invalid, F.lit("invalid_role"))
             .when(forbidden, F.lit("forbidden"))
             .when(F.col("__taken").isNotNull(), F.lit("duplicate_username")))
    reqs = reqs.withColumn("__stage", stage)
    reqs = first_per_key(reqs, "username", F.col("__stage").isNull())
    outcome = F.coalesce(F.col("__stage"), F.when(seq() == F.col("__first"), F.lit("created"))
                         .otherwise(F.lit("duplicate_username")))
    reqs = reqs.withColumn("outcome", outcome)

    def nonblank(c):
        return F.when(~blank(F.col(c)), F.col(c))

    is_manager = ar.isin(roles.FIELD_MANAGERS)
    created = reqs.filter(F.col("outcome") == "created").select(
        "request_id", "ts", "username", "role",
        F.when(is_manager, F.col("actor_province")).otherwise(nonblank("__b_province")).alias("province"),
        F.when(ar == "field_sales_manager", F.col("actor_region")).otherwise(nonblank("__b_region"))
        .alias("region"),
        nonblank("__b_area").alias("area"),
        F.when(F.col("role").isin(roles.FIELD_MANAGERS), roles.default_permissions_json("role"))
        .otherwise(F.coalesce(sorted_json_object("__b_permissions"), roles.default_permissions_json("role")))
        .alias("permissions"))
    ids = assign_employee_ids(created.select("request_id", "ts", "role", "province", "region"), staff)
    created = created.join(ids, "request_id", "left")
    outcomes = reqs.select("request_id", "outcome").join(
        created.select("request_id", "employee_id", "province", "region"), "request_id", "left")
    return CreateStaffResult(outcomes=outcomes, created=created, staff_before=staff)


# ---------------------------------------------------------------- rename

@dataclass
class RenameResult:
    outcomes: DataFrame  # request_id, outcome, username (the actor's final name)
    staff: DataFrame


def rename_staff(api_requests: DataFrame, staff: DataFrame) -> RenameResult:
    """not_found → unchanged (blank or current name) → name_taken → renamed.

    A name can be taken by only one rename per run (names freed in the run
    stay blocked), so the first eligible request for a name wins. Whether a
    request is eligible depends on the actor's current name, which depends on
    the actor's earlier renames; those only point backwards in time, so the
    rule is applied repeatedly until no outcome changes (a handful of rounds,
    one per level of dependency).
    """
    reqs = route_requests(api_requests, "users.update_me").select(
        "request_id", "ts", "actor_id", body_field("display_name").alias("name"))
    names = staff.select(F.col("id").alias("__sid"), F.col("username").alias("__stored_name"))
    holders = staff.select(F.col("username").alias("__held_name"), F.col("id").alias("__holder"))
    reqs = (reqs.join(names, F.col("actor_id") == F.col("__sid"), "left")
            .join(holders, F.col("name") == F.col("__held_name"), "left"))
    # A stored name held by another user blocks the request for good.
    reqs = (reqs.groupBy("request_id", "ts", "actor_id", "name", "__sid", "__stored_name")
            .agg(F.max(F.coalesce(F.col("__holder") != F.col("actor_id"), F.lit(False))).alias("__held_other")))
    exists = F.col("__sid").isNotNull()
    candidate = exists & ~blank(F.col("name")) & ~F.col("__held_other")
    reqs = reqs.withColumn("__candidate", candidate).withColumn("__renamed", F.lit(False))
    reqs = reqs.persist(StorageLevel.MEMORY_AND_DISK)
    # Per-actor history; one actor's own requests form a window partition.
    before = Window.partitionBy("actor_id").orderBy("ts", "request_id").rowsBetween(
        Window.unboundedPreceding, -1)
    current = reqs
    while True:
        cur_name = F.coalesce(F.last(F.when(F.col("__renamed"), F.col("name")), ignorenulls=True).over(before),
                              F.col("__stored_name"))
        step = current.withColumn("__current", cur_name)
        eligible = F.col("__candidate") & (F.col("name") != F.col("__current"))
        step = step.withColumn("__eligible", eligible)
        step = first_per_key(step, "name", F.col("__eligible"))
        step = step.withColumn("__renamed_next", F.col("__eligible") & (seq() == F.col("__first")))
        step = step.drop("__first").persist(StorageLevel.MEMORY_AND_DISK)
        changed = step.filter(F.col("__renamed") != F.col("__renamed_next")).limit(1).count()
        current.unpersist()
        current = step.withColumn("__renamed", F.col("__renamed_next")).drop("__renamed_next")
        if changed == 0:
            break
    outcome = (F.when(~exists, F.lit("not_found"))
               .when(blank(F.col("name")) | (F.col("name") == F.col("__current")), F.lit("unchanged"))
               .when(F.col("__renamed"), F.lit("renamed"))
               .otherwise(F.lit("name_taken")))
    final = (current.filter("__renamed").groupBy(F.col("actor_id").alias("__fa"))
             .agg(F.max(F.struct(F.col("ts"), F.col("request_id"), F.col("name"))).alias("__last")))
    decided = current.withColumn("outcome", outcome).join(final, F.col("actor_id") == F.col("__fa"), "left")
    outcomes = decided.select("request_id", "outcome",
                              F.when(exists, F.coalesce(F.col("__last.name"), F.col("__stored_name")))
                              .alias("username"))
    j = staff.join(final, staff["id"] == F.col("__fa"), "left")
    new_staff = j.select(*[F.coalesce(F.col("__last.name"), F.col(c)).alias(c) if c == "username"
                           else F.col(c) for c in staff.columns])
    return RenameResult(outcomes=outcomes, staff=new_staff)


# ---------------------------------------------------------------- permissions

@dataclass
class PermissionsResult:
    outcomes: DataFrame  # request_id, outcome, permissions
    staff: DataFrame


def set_permissions(api_requests: DataFrame, staff: DataFrame) -> PermissionsResult:
    """missing_fields (not a JSON object) → not_found_or_admin → updated (whole object replaced)."""
    reqs = route_requests(api_requests, "users.permissions").select(
        "request_id", "ts", F.col("target").try_cast("long").alias("__uid"),
        sorted_json_object(body_field("permissions")).alias("__perm"))
    targets = staff.select(F.col("id").alias("__tid"), F.col("role").alias("__trole"))
    reqs = reqs.join(targets, F.col("__uid") == F.col("__tid"), "left")
    outcome = (F.when(F.col("__perm").isNull(), F.lit("missing_fields"))
               .when(F.col("__tid").isNull() | F.coalesce(F.col("__trole") == "admin", F.lit(False)),
                     F.lit("not_found_or_admin"))
               .otherwise(F.lit("updated")))
    reqs = reqs.withColumn("outcome", outcome)
    outcomes = reqs.select("request_id", "outcome",
                           F.when(F.col("outcome") == "updated", F.col("__perm")).alias("permissions"))
    last = (reqs.filter(F.col("outcome") == "updated").groupBy(F.col("__uid").alias("__lu"))
            .agg(F.max(F.struct(F.col("ts"), F.col("request_id"), F.col("__perm"))).alias("__last")))
    j = staff.join(last, staff["id"] == F.col("__lu"), "left")
    new_staff = j.select(*[F.coalesce(F.col("__last.__perm"), F.col(c)).alias(c) if c == "permissions"
                           else F.col(c) for c in staff.columns])
    return PermissionsResult(outcomes=outcomes, staff=new_staff)


# ---------------------------------------------------------------- delete and purge

@dataclass
class StaffRemoval:
    removed: DataFrame  # __rid: ids of removed staff
    staff_before: DataFrame
    activity_before: DataFrame
    shops_before: DataFrame

    def staff(self) -> DataFrame:
        return self.staff_before.join(self.removed, F.col("id") == F.col("__rid"), "left_anti")

    def activity_logs(self) -> DataFrame:
        return self.activity_before.join(self.removed, F.col("user_id") == F.col("__rid"), "left_anti")

    def shops(self) -> DataFrame:
        """Both rep columns become NULL where either names a removed user.

        Two left joins (one per column) replace an OR-join.
        """
        r1 = self.removed.select(F.col("__rid").alias("__r1"))
        r2 = self.removed.select(F.col("__rid").alias("__r2"))
        j = (self.shops_before.join(r1, F.col("rep_id") == F.col("__r1"), "left")
             .join(r2, F.col("created_by_rep_id") == F.col("__r2"), "left"))
        hit = F.col("__r1").isNotNull() | F.col("__r2").isNotNull()
        return j.select(*[F.when(hit, F.lit(None).cast("long")).otherwise(F.col(c)).alias(c)
                          if c in ("rep_id", "created_by_rep_id") else F.col(c)
                          for c in self.shops_before.columns])

    def unassigned_shops(self) -> DataFrame:
        r1 = self.removed.select(F.col("__rid").alias("__r1"))
        r2 = self.removed.select(F.col("__rid").alias("__r2"))
        a = self.shops_before.join(r1, F.col("rep_id") == F.col("__r1"), "left_semi")
        b = self.shops_before.join(r2, F.col("created_by_rep_id") == F.col("__r2"), "left_semi")
        return a.select("id").union(b.select("id")).distinct()


@dataclass
class DeleteStaffResult(StaffRemoval):
    outcomes: DataFrame = None


def delete_staff(api_requests: DataFrame, staff: DataFrame, activity_logs: DataFrame,
                 shops: DataFrame) -> DeleteStaffResult:
    """not_found (none left) → forbidden (admins never; sys_admin only by admin) → deleted."""
    reqs = actor_roles(route_requests(api_requests, "users.delete"), staff)
    reqs = reqs.withColumn("__tid", F.col("target").try_cast("long"))
    targets = staff.select(F.col("id").alias("__sid"), F.col("role").alias("__trole"))
    reqs = reqs.join(targets, F.col("__tid") == F.col("__sid"), "left")
    exists = F.col("__sid").isNotNull()
    forbidden = F.coalesce(
        (F.col("__trole") == "admin")
        | ((F.col("__trole") == "sys_admin") & ~F.coalesce(F.col("actor_role") == "admin", F.lit(False))),
        F.lit(False))
    reqs = first_per_key(reqs, "__tid", exists & ~forbidden)
    outcome = (F.when(~exists, F.lit("not_found"))
               .when(F.col("__first").isNotNull() & (seq() > F.col("__first")), F.lit("not_found"))
               .when(forbidden, F.lit("forbidden"))
               .otherwise(F.lit("deleted")))
    reqs = reqs.withColumn("outcome", outcome)
    removed = reqs.filter(F.col("outcome") == "deleted").select(F.col("__tid").alias("__rid")).distinct()
    return DeleteStaffResult(removed=removed, staff_before=staff, activity_before=activity_logs,
                             shops_before=shops, outcomes=reqs.select("request_id", "outcome"))


def purge_non_admins(staff: DataFrame, activity_logs: DataFrame, shops: DataFrame) -> StaffRemoval:
    """Remove every staff row whose role is not exactly 'admin', with the deletion cascade."""
    removed = staff.filter(~F.coalesce(F.col("role") == "admin", F.lit(False))).select(
        F.col("id").alias("__rid"))
    return StaffRemoval(removed=removed, staff_before=staff, activity_before=activity_logs,
                        shops_before=shops)


def purge_counts(removal: StaffRemoval) -> DataFrame:
    """(item, count): staff deleted, activity rows deleted, shops unassigned."""
    parts = [
        ("staff_deleted", removal.staff_before.join(removal.removed, F.col("id") == F.col("__rid"), "left_semi")),
        ("activity_logs_deleted",
         removal.activity_before.join(removal.removed, F.col("user_id") == F.col("__rid"), "left_semi")),
        ("shops_unassigned", removal.unassigned_shops()),
    ]
    out = None
    for item, df in parts:
        row = df.agg(F.count(F.lit(1)).alias("count")).select(F.lit(item).alias("item"), "count")
        out = row if out is None else out.unionByName(row)
    return out


# ---------------------------------------------------------------- legacy migration

ADMIN_EMPLOYEE_ID = "SYS-000001"


def migrate_legacy_staff(staff: DataFrame) -> DataFrame:
    """Upgrade legacy rows: 'rep' → 'sales_distributor', 'REP-' → 'SD-', fix the admin account.

    The user named 'admin' becomes 'sysadmin' unless that name exists (then
    the 'admin' row is dropped); the lowest-id admin without an employee id
    gets SYS-000001 if nobody holds it; an admin row is added if none exists.
    Idempotent. The staff table is a bounded shared set, so the few flags
    are read as one aggregate row.
    """
    s = staff.select(
        *[F.when(F.col("role") == "rep", F.lit("sales_distributor")).otherwise(F.col("role")).alias(c)
          if c == "role" else
          F.when(F.col("employee_id").startswith("REP-"),
                 F.concat(F.lit("SD-"), F.substring(F.col("employee_id"), 5, 1 << 20))).otherwise(F.col(c)).alias(c)
          if c == "employee_id" else F.col(c) for c in staff.columns])
    has_sysadmin = not s.where(F.col("username") == "sysadmin").isEmpty()
    if has_sysadmin:
        s = s.filter(~F.coalesce(F.col("username") == "admin", F.lit(False)))
    else:
        s = s.withColumn("username", F.when(F.col("username") == "admin", F.lit("sysadmin"))
                         .otherwise(F.col("username")))
    # Of the rows that stay: the removed one may have held the id that another is to get.
    flags = s.agg(
        F.max(F.coalesce(F.col("employee_id") == ADMIN_EMPLOYEE_ID, F.lit(False))).alias("id_taken"),
        F.min(F.when((F.col("role") == "admin") & blank(F.col("employee_id")), F.col("id"))).alias("first_blank_admin"),
        F.max("id").alias("max_id"),
    ).first()
    if not flags["id_taken"] and flags["first_blank_admin"] is not None:
        s = s.withColumn("employee_id", F.when(F.col("id") == F.lit(flags["first_blank_admin"]),
                                               F.lit(ADMIN_EMPLOYEE_ID)).otherwise(F.col("employee_id")))
    has_admin = s.filter(F.col("role") == "admin").limit(1).count() > 0
    if not has_admin:
        new_id = (flags["max_id"] or 0) + 1
        row = s.sparkSession.range(1).select(
            *[F.lit(new_id).cast("long").alias(c) if c == "id" else
              F.lit("sysadmin").alias(c) if c == "username" else
              F.lit("admin").alias(c) if c == "role" else
              F.lit(ADMIN_EMPLOYEE_ID).alias(c) if c == "employee_id" else
              F.lit(None).cast(staff.schema[c].dataType).alias(c) for c in staff.columns])
        s = s.unionByName(row)
    return s
