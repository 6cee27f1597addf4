"""One runnable job per report or lifecycle step: ``job(spark, path) -> DataFrame``.

``path`` is a folder holding one Parquet file per table (``vouchers.parquet``,
``campaigns.parquet`` …). Jobs read only the tables they need, with declared
schemas. Reports return the lazy result; the caller decides where it goes.
Lifecycle steps write the tables they change, their outcomes and their messages
to a run folder and return rows read back from there.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolake.operators import columns, reports, views
from promolake.operators.requests import body_field, distinct_requests
from promolake.plans.published import publish, step
from promolake.sources.tables import read_table


def _t(spark: SparkSession, path: str, name: str) -> DataFrame:
    return read_table(spark, path, name)


# ---------------------------------------------------------------- reports

def conversion_funnel(spark, path):
    return reports.conversion_funnel(_t(spark, path, "vouchers"))


def platform_performance(spark, path):
    return reports.platform_performance(_t(spark, path, "vouchers"))


def daily_trend(spark, path):
    return reports.daily_trend(_t(spark, path, "vouchers"))


def campaign_performance(spark, path):
    return reports.campaign_performance(_t(spark, path, "campaigns"), _t(spark, path, "vouchers"))


def campaign_financials(spark, path):
    perf = reports.campaign_performance(_t(spark, path, "campaigns"), _t(spark, path, "vouchers"))
    return reports.campaign_financials(perf)


def executive_summary(spark, path):
    return reports.executive_summary(_t(spark, path, "vouchers"), _t(spark, path, "campaigns"))


def location_redemptions(spark, path):
    return reports.location_redemptions(_t(spark, path, "redemptions"), _t(spark, path, "shops"))


def dashboard_summary(spark, path):
    return reports.dashboard_summary(_t(spark, path, "vouchers"), _t(spark, path, "redemptions"))


def shop_scan_counts(spark, path):
    return reports.shop_scan_counts(_t(spark, path, "shops"), _t(spark, path, "redemptions"))


def campaign_stats(spark, path):
    """Status counts for the campaign ids that back-office calls target."""
    api = _t(spark, path, "api_requests")
    keys = (api.filter(F.col("route").isin("campaigns.update", "campaigns.expire", "campaigns.delete")
                       & F.col("target").isNotNull())
            .select(F.col("target").alias("campaign_id")).distinct())
    return reports.campaign_stats(_t(spark, path, "vouchers"), keys)


def campaign_funnel(spark, path):
    return reports.campaign_funnel(_t(spark, path, "vouchers"))


def campaign_platforms(spark, path):
    return reports.campaign_platforms(_t(spark, path, "vouchers"))


def campaign_trend(spark, path):
    return reports.campaign_trend(_t(spark, path, "vouchers"))


def campaign_regions(spark, path):
    return reports.campaign_regions(_t(spark, path, "redemptions"), _t(spark, path, "shops"),
                                    _t(spark, path, "vouchers"))


def table_counts(spark, path):
    return reports.table_counts(_t(spark, path, "staff"), _t(spark, path, "shops"),
                                _t(spark, path, "activity_logs"), _t(spark, path, "redemptions"))


def top_regions(spark, path):
    return reports.top_regions(_t(spark, path, "shops"), _t(spark, path, "redemptions"))


def latest_sale(spark, path):
    return reports.latest_sale(_t(spark, path, "redemptions"), _t(spark, path, "vouchers"))


def best_campaign(spark, path):
    return reports.best_campaign(_t(spark, path, "vouchers"))


def rep_shop_performance(spark, path):
    return reports.rep_shop_performance(_t(spark, path, "shops"), _t(spark, path, "staff"),
                                        _t(spark, path, "redemptions"))


def sms_failure_daily(spark, path):
    return reports.sms_failure_daily(_t(spark, path, "sms_logs"))


def territory_coverage(spark, path):
    areas = views.flatten_territories(_t(spark, path, "territories"))
    return reports.territory_coverage(areas, _t(spark, path, "shops"), _t(spark, path, "redemptions"))


def campaign_budget_burn(spark, path):
    return reports.campaign_budget_burn(_t(spark, path, "campaigns"), _t(spark, path, "vouchers"),
                                        _t(spark, path, "redemptions"))


def customer_claim_history(spark, path):
    return reports.customer_claim_history(_t(spark, path, "vouchers"))


def claim_duplicates_audit(spark, path):
    return reports.claim_duplicates_audit(_t(spark, path, "vouchers"))


def voucher_code_collisions(spark, path):
    return reports.voucher_code_collisions(_t(spark, path, "vouchers"))


def approx_claimants_per_campaign(spark, path):
    return reports.approx_claimants_per_campaign(_t(spark, path, "vouchers"))


def redemption_latency_quantiles(spark, path):
    return reports.redemption_latency_quantiles(_t(spark, path, "redemptions"),
                                                _t(spark, path, "vouchers"))


# ---------------------------------------------------------------- views

def list_campaigns(spark, path):
    return views.list_campaigns(_t(spark, path, "campaigns"))


def active_campaigns(spark, path):
    return views.active_campaigns(_t(spark, path, "campaigns"))


def list_sms_logs(spark, path):
    return views.list_sms_logs(_t(spark, path, "sms_logs"))


def activity_feed(spark, path):
    return views.activity_feed(_t(spark, path, "activity_logs"), _t(spark, path, "staff"),
                               _t(spark, path, "shops"))


def registration_log(spark, path):
    return views.registration_log(_t(spark, path, "shops"), _t(spark, path, "staff"))


def user_profiles(spark, path):
    """Profiles of the staff who made back-office calls."""
    api = _t(spark, path, "api_requests")
    keys = api.filter(F.col("actor_id").isNotNull()).select(F.col("actor_id").alias("id"))
    return views.user_profiles(_t(spark, path, "staff"), keys)


def lookup_campaigns(spark, path):
    """Resolve the campaign ids that claimants typed."""
    reqs = _t(spark, path, "claim_requests")
    keys = reqs.filter(F.col("campaign_id").isNotNull()).select(F.col("campaign_id").alias("key"))
    return views.lookup_campaigns(_t(spark, path, "campaigns"), keys)


def lookup_shops(spark, path):
    """Resolve the shop slugs that were scanned."""
    reqs = _t(spark, path, "redemption_requests")
    keys = reqs.filter(F.col("shop_slug").isNotNull()).select(F.col("shop_slug").alias("key"))
    return views.lookup_shops(_t(spark, path, "shops"), keys)


def shops_in_scope(spark, path):
    return views.shops_in_scope(_t(spark, path, "shops"), _t(spark, path, "staff"))


def users_in_scope(spark, path):
    return views.users_in_scope(_t(spark, path, "staff"))


def team_roster(spark, path):
    return views.team_roster(_t(spark, path, "staff"))


def search_team(spark, path, text: str = "ka"):
    return views.search_team(_t(spark, path, "staff"), text)


def search_shops(spark, path, text: str = "mart"):
    return views.search_shops(_t(spark, path, "shops"), text)


def resolve_login_identity(spark, path):
    """Match login identifiers in the back-office feed to staff members."""
    api = distinct_requests(_t(spark, path, "api_requests").filter(F.col("route") == "auth.login"))
    ident = api.select("request_id", body_field("identifier").alias("identifier"))
    return views.resolve_identity(ident, _t(spark, path, "staff")).select(
        "request_id", "identifier", "user_id", "matched_by")


def audit_access(spark, path):
    api = distinct_requests(_t(spark, path, "api_requests"))
    return views.audit_access(api, _t(spark, path, "staff"))


def flatten_territories(spark, path):
    return views.flatten_territories(_t(spark, path, "territories"))


def validate_shop_territories(spark, path):
    return views.validate_territories(_t(spark, path, "shops"), _t(spark, path, "territories"))


# ---------------------------------------------------------------- column jobs

def normalize_claim_mobiles(spark, path):
    return columns.normalize_claim_mobiles(distinct_requests(_t(spark, path, "claim_requests")))


def shop_sms_recipients(spark, path):
    return columns.shop_sms_recipients(_t(spark, path, "shops"))


def location_prefixes(spark, path):
    return columns.shop_location_prefixes(_t(spark, path, "shops"))


def qr_manifest(spark, path, base_url: str = columns.DEFAULT_BASE_URL):
    return columns.qr_manifest(_t(spark, path, "shops"), base_url)


def attribute_landing_clicks(spark, path):
    from promolake.functions.urls import attribute_clicks
    reqs = distinct_requests(_t(spark, path, "claim_requests")).filter(F.col("landing_url").isNotNull())
    return attribute_clicks(reqs.select("request_id", "landing_url")).select(
        "request_id", "campaign", "ad_id", "platform")


def effective_permissions(spark, path):
    return columns.effective_permissions(_t(spark, path, "staff"))


def mint_claim_codes(spark, path):
    reqs = distinct_requests(_t(spark, path, "claim_requests"))
    return columns.mint_codes(reqs, columns.code_seed(spark))


# ---------------------------------------------------------------- claims

def resolve_claim_campaigns(spark, path):
    from promolake.operators.claims import resolve_campaigns
    reqs = distinct_requests(_t(spark, path, "claim_requests"))
    return resolve_campaigns(reqs.select("request_id", "ts", "campaign_id"),
                             _t(spark, path, "campaigns")).select(
        "request_id", "resolved_campaign_id", "fell_back")


def _claims(spark, path):
    from promolake.operators.claims import claim_vouchers as run_claims
    return run_claims(_t(spark, path, "claim_requests"), _t(spark, path, "campaigns"),
                      _t(spark, path, "vouchers"), seed=columns.code_seed(spark))


def claim_vouchers(spark, path):
    from promolake.operators.messages import claim_messages
    claims = _claims(spark, path)
    claims = replace(claims, minted=step(claims.minted, "minted-claims"))
    return publish(spark, "claim-vouchers", "outcomes", vouchers=claims.vouchers(), outbox=claim_messages(claims),
                   outcomes=claims.outcomes)


def claim_outcomes_daily(spark, path):
    from promolake.operators.claims import claim_outcomes_daily as daily
    return daily(_claims(spark, path).outcomes, _t(spark, path, "claim_requests"))


# ---------------------------------------------------------------- redemptions

def _redemptions(spark, path):
    from promolake.operators.redemptions import redeem_vouchers as run_redeem
    return run_redeem(_t(spark, path, "redemption_requests"), _t(spark, path, "shops"),
                      _t(spark, path, "vouchers"), _t(spark, path, "redemptions"),
                      seed=columns.code_seed(spark))


def redeem_vouchers(spark, path):
    from promolake.operators.messages import redemption_messages
    scans = _redemptions(spark, path)
    scans = replace(scans, accepted=step(scans.accepted, "accepted-scans"))
    return publish(spark, "redeem-vouchers", "outcomes", vouchers=scans.vouchers(), redemptions=scans.redemptions(),
                   outbox=redemption_messages(scans), outcomes=scans.outcomes)


# ---------------------------------------------------------------- campaign administration

def create_campaigns(spark, path):
    from promolake.operators.campaign_admin import create_campaigns as run
    out = run(_t(spark, path, "api_requests"), _t(spark, path, "campaigns"))
    return publish(spark, "create-campaigns", "outcomes", campaigns=out.campaigns(), outcomes=out.outcomes)


def patch_campaigns(spark, path):
    from promolake.operators.campaign_admin import patch_campaigns as run
    out = run(_t(spark, path, "api_requests"), _t(spark, path, "campaigns"))
    out = publish(spark, "patch-campaigns", "campaigns", campaigns=out.campaigns, outcomes=out.outcomes)
    return out.select("id", "campaign_id", "campaign_name", "status", "end_date", "description",
                      "voucher_limit", "budget", "updated_at")


def expire_campaigns(spark, path):
    from promolake.operators.campaign_admin import expire_campaigns as run
    out = run(_t(spark, path, "api_requests"), _t(spark, path, "campaigns"),
              _t(spark, path, "vouchers"))
    out = publish(spark, "expire-campaigns", "vouchers", campaigns=out.campaigns, vouchers=out.vouchers,
                  outcomes=out.outcomes)
    return out.select("id", "claim_status", "expiry_status")


def auto_expire_campaigns(spark, path):
    from promolake.operators.campaign_admin import auto_expire
    out = auto_expire(_t(spark, path, "campaigns"), _t(spark, path, "vouchers"))
    out = publish(spark, "auto-expire", "vouchers", campaigns=out.campaigns, vouchers=out.vouchers)
    return out.select("id", "claim_status", "expiry_status")


def delete_campaigns(spark, path):
    from promolake.operators.campaign_admin import delete_campaigns as run
    out = run(_t(spark, path, "api_requests"), _t(spark, path, "staff"), _t(spark, path, "campaigns"),
              _t(spark, path, "vouchers"), _t(spark, path, "redemptions"))
    return publish(spark, "delete-campaigns", "outcomes", campaigns=out.campaigns(), vouchers=out.vouchers(),
                   redemptions=out.redemptions(), outcomes=out.outcomes)


# ---------------------------------------------------------------- shop administration

def assign_shop_ids(spark, path):
    from promolake.operators.identifiers import assign_shop_ids as run
    from promolake.operators.shop_admin import shop_registrations
    regs = shop_registrations(_t(spark, path, "api_requests")).filter(~F.col("__missing"))
    return run(regs.select("request_id", "ts", "province", "region"), _t(spark, path, "shops"))


def assign_unique_slugs(spark, path):
    from promolake.operators.identifiers import assign_unique_slugs as run
    from promolake.operators.shop_admin import shop_registrations
    regs = shop_registrations(_t(spark, path, "api_requests")).filter(~F.col("__missing"))
    return run(regs.select("request_id", "ts", "shop_name"), _t(spark, path, "shops"))


def register_shops(spark, path):
    from promolake.operators import messages
    from promolake.operators.shop_admin import register_shops as run
    shops = _t(spark, path, "shops")
    out = run(_t(spark, path, "api_requests"), shops, _t(spark, path, "staff"))
    new = step(out.new_shops(), "new-shops")
    activity = messages.append_activity(messages.registration_events(out, new), _t(spark, path, "activity_logs"))
    return publish(spark, "register-shops", "outcomes", shops=shops.unionByName(new.select(*shops.columns)),
                   activity_logs=activity, outbox=messages.registration_messages(new), outcomes=out.outcomes)


def link_qr_codes(spark, path):
    from promolake.operators.shop_admin import link_qr_codes as run
    from promolake.operators import messages
    shops = _t(spark, path, "shops")
    out = run(_t(spark, path, "api_requests"), shops)
    activity = messages.append_activity(messages.link_events(out, shops), _t(spark, path, "activity_logs"))
    return publish(spark, "link-qr-codes", "outcomes", shops=out.shops(), activity_logs=activity, outcomes=out.outcomes)


def delete_shops(spark, path):
    from promolake.operators.shop_admin import delete_shops as run
    out = run(_t(spark, path, "api_requests"), _t(spark, path, "staff"), _t(spark, path, "shops"),
              _t(spark, path, "activity_logs"), _t(spark, path, "redemptions"))
    return publish(spark, "delete-shops", "outcomes", shops=out.shops(), activity_logs=out.activity_logs(),
                   redemptions=out.redemptions(), outcomes=out.outcomes)


# ---------------------------------------------------------------- staff administration

def assign_employee_ids(spark, path):
    from promolake.operators.identifiers import assign_employee_ids as run
    reqs = distinct_requests(_t(spark, path, "api_requests").filter(F.col("route") == "users.create"))
    reqs = reqs.select("request_id", "ts", body_field("role").alias("role"),
                       body_field("province").alias("province"), body_field("region").alias("region"))
    return run(reqs, _t(spark, path, "staff"))


def create_staff(spark, path):
    from promolake.operators.staff_admin import create_staff as run
    out = run(_t(spark, path, "api_requests"), _t(spark, path, "staff"))
    return publish(spark, "create-staff", "outcomes", staff=out.staff(), outcomes=out.outcomes)


def rename_staff(spark, path):
    from promolake.operators.staff_admin import rename_staff as run
    out = run(_t(spark, path, "api_requests"), _t(spark, path, "staff"))
    return publish(spark, "rename-staff", "outcomes", staff=out.staff, outcomes=out.outcomes)


def set_permissions(spark, path):
    from promolake.operators.staff_admin import set_permissions as run
    out = run(_t(spark, path, "api_requests"), _t(spark, path, "staff"))
    return publish(spark, "set-permissions", "outcomes", staff=out.staff, outcomes=out.outcomes)


def delete_staff(spark, path):
    from promolake.operators.staff_admin import delete_staff as run
    out = run(_t(spark, path, "api_requests"), _t(spark, path, "staff"), _t(spark, path, "activity_logs"),
              _t(spark, path, "shops"))
    return publish(spark, "delete-staff", "outcomes", staff=out.staff(), activity_logs=out.activity_logs(),
                   shops=out.shops(), outcomes=out.outcomes)


def purge_non_admins(spark, path):
    from promolake.operators.staff_admin import purge_counts, purge_non_admins as run
    out = run(_t(spark, path, "staff"), _t(spark, path, "activity_logs"), _t(spark, path, "shops"))
    return publish(spark, "purge-staff", "counts", staff=out.staff(), activity_logs=out.activity_logs(),
                   shops=out.shops(), counts=purge_counts(out))


def migrate_legacy_staff(spark, path):
    from promolake.operators.staff_admin import migrate_legacy_staff as run
    return publish(spark, "migrate-staff", "staff", staff=run(_t(spark, path, "staff"))).select(
        "id", "username", "employee_id", "role", "province", "region", "area", "permissions")


# ---------------------------------------------------------------- audit events and messages

def activity_events(spark, path):
    """Audit rows for successful logins, shop registrations and QR links in the feed."""
    from promolake.operators import messages
    from promolake.operators.shop_admin import link_qr_codes as link, register_shops as register
    api, staff, shops = _t(spark, path, "api_requests"), _t(spark, path, "staff"), _t(spark, path, "shops")
    reg = register(api, shops, staff)
    events = (messages.login_events(api, staff)
              .unionByName(messages.registration_events(reg))
              .unionByName(messages.link_events(link(api, shops), shops)))
    events = step(events.select(*messages.EVENT_COLUMNS), "new-events")
    activity = messages.append_activity(events, _t(spark, path, "activity_logs"))
    return publish(spark, "activity-events", "events", activity_logs=activity, events=events)


def sms_outbox(spark, path):
    """Messages for new claims, redemptions and shop registrations of the feeds."""
    from promolake.operators import messages
    claims = _claims(spark, path)
    redemptions = _redemptions(spark, path)
    from promolake.operators.shop_admin import register_shops as register
    reg = register(_t(spark, path, "api_requests"), _t(spark, path, "shops"), _t(spark, path, "staff"))
    out = (messages.claim_messages(claims)
           .unionByName(messages.redemption_messages(redemptions))
           .unionByName(messages.registration_messages(reg.new_shops())))
    return out.select(*messages.OUTBOX_COLUMNS)


def sms_delivery_log(spark, path):
    """Every attempt of the feed judged by the gateway's answer and appended to the message log."""
    from promolake.operators.messages import append_messages, delivery_results
    results = step(delivery_results(_t(spark, path, "sms_attempts")), "delivery-results")
    return publish(spark, "delivery-log", "results", sms_logs=append_messages(results, _t(spark, path, "sms_logs")), results=results)


def resend_voucher_codes(spark, path):
    """Queue the code again for customers who could still redeem it but never got the message."""
    from promolake.operators.customers import undelivered_codes
    from promolake.operators.messages import DEFAULT_BRAND
    waiting = step(undelivered_codes(_t(spark, path, "vouchers"), _t(spark, path, "sms_logs")), "undelivered-codes")
    outbox = waiting.select(F.lit("voucher_customer").alias("sms_type"), "recipient", F.col("claim_id").alias("related_id"),
                            F.format_string(f"{DEFAULT_BRAND}: your voucher %s is still waiting. Show it at a partner shop.", "voucher_code").alias("message"))
    return publish(spark, "resend-codes", "queued", outbox=outbox, queued=waiting.drop("voucher_code"))


# ---------------------------------------------------------------- customers, owners and settlement

def customer_cohorts(spark, path):
    """Monthly cohorts of new customers and what they claim and redeem in later months."""
    from promolake.operators.customers import customer_cohorts as run
    return run(_t(spark, path, "vouchers"))


def pseudonymize_snapshot(spark, path):
    """Write the tables for analysts with tokens for phone numbers; gives each row's token.

    The secret is read from ``spark.promolake.personSecret``. Its default is
    for local trials only, as anyone can read it here.
    """
    from promolake.operators.customers import pseudonymize
    secret = spark.conf.get("spark.promolake.personSecret", "local trial")
    tables = {name: _t(spark, path, name) for name in ("vouchers", "shops", "sms_logs", "activity_logs")}
    safe = pseudonymize(**tables, secret=secret)
    numbers = {"vouchers": "customer_mobile", "shops": "owner_mobile", "sms_logs": "recipient_mobile"}
    people = [safe[name].select(F.lit(name).alias("source"), "id", F.col(number).alias("person")) for name, number in numbers.items()]
    return publish(spark, "pseudonymized", "people", **safe, people=people[0].unionByName(people[1]).unionByName(people[2]))


def shop_owner_groups(spark, path):
    """Shops that share a phone, identity or business number, directly or through others."""
    from promolake.operators.owners import shop_owner_groups as run
    return run(_t(spark, path, "shops"))


def reconcile_redemptions(spark, path):
    """Claims on which voucher status and redemption records disagree."""
    from promolake.operators.settlement import reconcile_redemptions as run
    return run(_t(spark, path, "vouchers"), _t(spark, path, "redemptions"))


def shop_settlement(spark, path):
    """What each shop is owed a month, every claim paid once."""
    from promolake.operators.settlement import shop_settlement as run
    return run(_t(spark, path, "redemptions"), _t(spark, path, "vouchers"), _t(spark, path, "campaigns"))


def redemption_propensity(spark, path, as_of="2024-01-01 00:00:00"):
    """Chance that a recent claim is redeemed within two weeks; the learned model is stored with the run."""
    from promolake.operators.propensity import redemption_propensity as run
    from promolake.session import join_path, new_work_dir
    model = join_path(new_work_dir(spark, "propensity"), "model")
    return run(_t(spark, path, "vouchers"), _t(spark, path, "redemptions"), as_of, model)


def shop_activity_summary(spark, path):
    """Monthly logins, QR links and redemptions of each shop's distributor, beside the shop's own redemptions."""
    from promolake.operators.distributors import shop_activity_summary as run
    return run(_t(spark, path, "shops"), _t(spark, path, "activity_logs"), _t(spark, path, "redemptions"))


def assign_shops_to_distributors(spark, path):
    """Give shops without a distributor one of their territory, and write the shops with them."""
    from promolake.operators.assignment import assign_shops_to_distributors as run, with_new_distributors
    shops = _t(spark, path, "shops")
    assigned = step(run(shops, _t(spark, path, "staff")), "assigned-shops")
    return publish(spark, "assign-shops", "assigned", shops=with_new_distributors(shops, assigned), assigned=assigned)


def liability_rollforward(spark, path, last_month="2023-12-01"):
    """Monthly accounts of open vouchers per campaign."""
    from promolake.operators.settlement import liability_rollforward as run
    return run(_t(spark, path, "vouchers"), _t(spark, path, "redemptions"), _t(spark, path, "campaigns"), last_month)


def forecast_redemption_cost(spark, path, as_of="2024-01-01 00:00:00"):
    """Expected redemptions of open vouchers and their cost, per running campaign."""
    from promolake.operators.forecast import forecast_redemption_cost as run
    return run(_t(spark, path, "vouchers"), _t(spark, path, "redemptions"), _t(spark, path, "campaigns"), as_of)


def campaign_overlap(spark, path):
    """Pairs of campaigns that reach the same customers."""
    from promolake.operators.customers import campaign_overlap as run
    return run(_t(spark, path, "vouchers"))


def code_guessing_runs(spark, path):
    """Series of unknown codes tried at one shop, and the scan that then worked."""
    from promolake.operators.guessing import code_guessing_runs as run
    return run(_t(spark, path, "redemption_requests"), _t(spark, path, "vouchers"))


def claim_journeys(spark, path):
    """Write one wide row per voucher, from ad to shop, in a folder for each month of claims."""
    from promolake.operators.journeys import claim_journeys as run, write_by_month
    from promolake.session import join_path, new_work_dir
    tables = {name: _t(spark, path, name) for name in ("vouchers", "campaigns", "sms_logs", "redemptions", "shops", "staff")}
    return write_by_month(run(**tables), join_path(new_work_dir(spark, "journeys"), "claims")).drop("month")


# ---------------------------------------------------------------- data quality and maintenance

def constraint_violations(spark, path):
    from promolake.operators.quality import CHECKED_TABLES, constraint_violations as run
    from promolake.sources.tables import load_tables
    return run(load_tables(spark, path, CHECKED_TABLES))


def purge_old_claims(spark, path, cutoff: str = "2023-08-01 00:00:00"):
    from promolake.operators.quality import purge_old_claims as run
    vouchers, redemptions, counts = run(_t(spark, path, "vouchers"), _t(spark, path, "redemptions"), cutoff)
    return publish(spark, "purge-claims", "counts", vouchers=vouchers, redemptions=redemptions, counts=counts)


def load_snapshot_tables(spark, path, database: str | None = None):
    """Typed load of the snapshot into managed tables with per-table row counts."""
    from promolake.session import new_work_dir
    from promolake.sources.tables import load_snapshot_tables as run
    if database is None:
        database = "promolake_snapshot"
        location = new_work_dir(spark, "warehouse")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    return run(spark, path, database)


# ---------------------------------------------------------------- streams

def stream_claims(spark, path):
    """The claim feed file read as a stream and applied batch by batch in arrival order."""
    from promolake.session import join_path, new_work_dir
    from promolake.streaming.claims import run_claim_stream
    state = join_path(new_work_dir(spark, "claims"), "state")
    return run_claim_stream(spark, path, path, state, file_glob="claim_requests.parquet")


def stream_redemptions(spark, path):
    """The scan feed file read as a stream and applied batch by batch in arrival order."""
    from promolake.session import join_path, new_work_dir
    from promolake.streaming.claims import run_redemption_stream
    state = join_path(new_work_dir(spark, "redemptions"), "state")
    return run_redemption_stream(spark, path, path, state, file_glob="redemption_requests.parquet")


def stream_daily_trend(spark, path):
    """Vouchers read as a stream of versions into per-day state; the 30-day trend from that state."""
    from promolake.session import join_path, new_work_dir
    from promolake.streaming.trend import current_trend, run_trend_stream
    state = join_path(new_work_dir(spark, "trend"), "state")
    run_trend_stream(spark, path, state, file_glob="vouchers.parquet")
    return current_trend(spark, state)


# ---------------------------------------------------------------- exports

def export_roi_report(spark, path):
    """Write the ROI report file and read its lines back."""
    from promolake.session import new_work_dir
    from promolake.sources.exports import export_roi_report as run, read_lines
    from promolake.sources.tables import load_tables
    tables = load_tables(spark, path, ["campaigns", "vouchers", "redemptions", "shops"])
    return read_lines(spark, run(spark, tables, new_work_dir(spark, "exports")))


def export_shop_portfolio(spark, path):
    """Write the portfolio of the first distributor with a place (by id) and read it back."""
    from promolake.session import new_work_dir
    from promolake.sources.exports import export_shop_portfolio as run, read_lines
    staff = _t(spark, path, "staff")
    first = (staff.filter((F.col("role") == "sales_distributor") & F.col("province").isNotNull())
             .orderBy("id").limit(1).collect())
    viewer = first[0].asDict() if first else {"role": "admin"}
    return read_lines(spark, run(spark, _t(spark, path, "shops"), viewer, new_work_dir(spark, "exports")))


def format_report_columns(spark, path):
    """Campaign report rows formatted for export."""
    from promolake.functions.formatting import format_campaign_rows
    perf = reports.campaign_performance(_t(spark, path, "campaigns"), _t(spark, path, "vouchers"))
    return format_campaign_rows(perf, reports.campaign_financials(perf)).drop("__redeemed")


# ---------------------------------------------------------------- whole-feed runs

def apply_api_requests(spark, path):
    """Every back-office call of the feed with its route and outcome."""
    from promolake.plans.backoffice import apply_api_requests as run
    from promolake.sources.tables import load_tables
    done = run(_t(spark, path, "api_requests"), load_tables(spark, path))
    changed = {name: df for name, df in done.tables.items() if name not in ("territories", "sms_logs")}
    return publish(spark, "office-day", "outcomes", **changed, outbox=done.outbox, outcomes=done.outcomes)


def daily_lifecycle_run(spark, path):
    """The whole day on the snapshot and feeds of ``path``; returns requests per (job, outcome)."""
    from promolake.plans.daily import daily_lifecycle_run as run
    from promolake.session import new_work_dir
    return run(spark, path, path, new_work_dir(spark, "day"))


def stream_api_requests(spark, path):
    """The back-office feed file read as a stream and applied batch by batch."""
    from promolake.session import join_path, new_work_dir
    from promolake.streaming.backoffice import run_office_stream
    state = join_path(new_work_dir(spark, "office-stream"), "state")
    return run_office_stream(spark, path, path, state, file_glob="api_requests.parquet")


def redemption_outcomes_daily(spark, path):
    """Shop scans of the feed per day and outcome."""
    from promolake.operators.redemptions import redemption_outcomes_daily as daily
    return daily(_redemptions(spark, path).outcomes, _t(spark, path, "redemption_requests"))
