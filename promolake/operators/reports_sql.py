"""Reference SQL (DuckDB dialect) stating what each report returns.

Tables are views named after the tables; parameters take their defaults
(as_of 2024-01-01 00:00:00, 30 days, k = 10). Tests compare the Spark plans
with these statements row for row.
"""

# 100·n/d rounded half-up to one decimal, on integers.
_PCT = "CASE WHEN {d} > 0 THEN ((2000 * ({n}) + ({d})) // (2 * ({d}))) / 10.0 END"


def pct_sql(n: str, d: str) -> str:
    return _PCT.format(n=n, d=d)


CONVERSION_FUNNEL_SQL = """
SELECT count(*) AS total_claims,
       sum(CASE WHEN claim_status = 'redeemed' THEN 1 ELSE 0 END) AS total_redeemed,
       sum(CASE WHEN claim_status = 'expired' THEN 1 ELSE 0 END) AS total_expired,
       sum(CASE WHEN claim_status = 'claimed' THEN 1 ELSE 0 END) AS total_pending
FROM vouchers
"""

PLATFORM_PERFORMANCE_SQL = f"""
WITH g AS (
  SELECT CASE WHEN platform IS NULL OR platform = '' THEN 'other' ELSE platform END AS platform,
         count(*) AS claims,
         sum(CASE WHEN claim_status = 'redeemed' THEN 1 ELSE 0 END) AS redeemed,
         sum(CASE WHEN claim_status = 'expired' THEN 1 ELSE 0 END) AS expired,
         sum(CASE WHEN claim_status = 'claimed' THEN 1 ELSE 0 END) AS pending
  FROM vouchers GROUP BY 1)
SELECT platform, claims, redeemed, expired, pending, {pct_sql('redeemed', 'claims')} AS conversion_rate
FROM g
"""

DAILY_TREND_SQL = f"""
WITH g AS (
  SELECT CAST(created_at AS DATE) AS day, count(*) AS claims,
         sum(CASE WHEN claim_status = 'redeemed' THEN 1 ELSE 0 END) AS redemptions
  FROM vouchers WHERE created_at >= TIMESTAMP '2023-12-02 00:00:00' GROUP BY 1)
SELECT day, claims, redemptions, {pct_sql('redemptions', 'claims')} AS rate FROM g
"""

CAMPAIGN_PERFORMANCE_SQL = f"""
WITH v AS (
  SELECT campaign_id, count(*) AS claims,
         sum(CASE WHEN claim_status = 'redeemed' THEN 1 ELSE 0 END) AS redeemed,
         sum(CASE WHEN claim_status = 'claimed' THEN 1 ELSE 0 END) AS pending,
         sum(CASE WHEN claim_status = 'expired' THEN 1 ELSE 0 END) AS expired
  FROM vouchers GROUP BY campaign_id)
SELECT c.campaign_id, c.campaign_name, c.status, c.start_date, c.end_date, c.budget,
       c.voucher_limit, c.voucher_value, c.objective, c.target_audience,
       coalesce(v.claims, 0) AS claims, coalesce(v.redeemed, 0) AS redeemed,
       coalesce(v.pending, 0) AS pending, coalesce(v.expired, 0) AS expired,
       {pct_sql('coalesce(v.redeemed, 0)', 'coalesce(v.claims, 0)')} AS conversion_rate
FROM campaigns c LEFT JOIN v ON v.campaign_id = c.campaign_id
"""

CAMPAIGN_FINANCIALS_SQL = f"""
WITH v AS (
  SELECT campaign_id, count(*) AS claims,
         sum(CASE WHEN claim_status = 'redeemed' THEN 1 ELSE 0 END) AS redeemed,
         sum(CASE WHEN claim_status = 'claimed' THEN 1 ELSE 0 END) AS pending
  FROM vouchers GROUP BY campaign_id),
p AS (
  SELECT c.campaign_id, c.start_date, c.end_date,
         coalesce(c.budget, 0) AS budget,
         coalesce(TRY_CAST(nullif(regexp_extract(coalesce(c.voucher_value, ''),
                  '^\\s*([+-]?(\\d+\\.?\\d*|\\.\\d+))', 1), '') AS DECIMAL(28, 8)), 0) AS value,
         coalesce(v.redeemed, 0) AS redeemed, coalesce(v.pending, 0) AS pending
  FROM campaigns c LEFT JOIN v ON v.campaign_id = c.campaign_id),
m AS (
  SELECT *, round(CAST(redeemed AS DECIMAL(20, 0)) * value, 2) AS spent,
         round(CAST(pending AS DECIMAL(20, 0)) * value, 2) AS liability
  FROM p)
SELECT campaign_id, CAST(value AS DOUBLE) AS value, CAST(spent AS DOUBLE) AS money_spent,
       CASE WHEN budget > 0 THEN
         {pct_sql('CAST(spent * 100 AS BIGINT)', 'CAST(budget * 100 AS BIGINT)')} END AS budget_pct,
       CASE WHEN budget > 0 AND redeemed > 0 THEN
         ((2 * CAST(budget * 100 AS BIGINT) + redeemed) // (2 * redeemed)) / 100.0 END AS cpa,
       CAST(liability AS DOUBLE) AS liability,
       CAST(floor(epoch_us(end_date - start_date) / 86400000000.0 + 0.5) AS BIGINT) AS duration_days
FROM m
"""

EXECUTIVE_SUMMARY_SQL = f"""
WITH f AS (
  SELECT count(*) AS total_claims,
         coalesce(sum(CASE WHEN claim_status = 'redeemed' THEN 1 ELSE 0 END), 0) AS total_redeemed,
         coalesce(sum(CASE WHEN claim_status = 'claimed' THEN 1 ELSE 0 END), 0) AS total_pending,
         coalesce(sum(CASE WHEN claim_status = 'expired' THEN 1 ELSE 0 END), 0) AS total_expired
  FROM vouchers),
c AS (SELECT coalesce(sum(CASE WHEN status = 'active' THEN 1 ELSE 0 END), 0) AS active_campaigns,
             count(*) AS all_campaigns FROM campaigns)
SELECT total_claims, total_redeemed, total_pending, total_expired,
       coalesce({pct_sql('total_redeemed', 'total_claims')}, 0.0) AS overall_rate,
       active_campaigns, all_campaigns
FROM f, c
"""

LOCATION_REDEMPTIONS_SQL = """
SELECT s.province, s.region, s.area, count(*) AS redemption_count
FROM redemptions r JOIN shops s ON s.shop_id = r.shop_id
WHERE s.province IS NOT NULL
GROUP BY s.province, s.region, s.area
"""

DASHBOARD_SUMMARY_SQL = f"""
WITH t AS (SELECT count(*) AS total_claims FROM vouchers),
s AS (SELECT count(*) FILTER (WHERE final_status = 'redeemed') AS confirmed_sales FROM redemptions),
code AS (SELECT claim_id, arg_min(voucher_code, id) AS voucher_code FROM vouchers GROUP BY claim_id),
l AS (
  SELECT r.redemption_id AS latest_redemption_id, r.redeemed_at AS latest_redeemed_at,
         code.voucher_code AS latest_voucher_code
  FROM redemptions r JOIN code ON code.claim_id = r.claim_id
  WHERE r.final_status = 'redeemed'
  ORDER BY r.redeemed_at DESC NULLS FIRST, r.redemption_id ASC LIMIT 1),
b AS (
  SELECT campaign_id AS best_campaign_id, count(*) AS best_campaign_redeemed
  FROM vouchers WHERE claim_status = 'redeemed'
  GROUP BY campaign_id ORDER BY 2 DESC, 1 ASC LIMIT 1)
SELECT t.total_claims, s.confirmed_sales,
       coalesce({pct_sql('s.confirmed_sales', 't.total_claims')}, 0.0) AS redemption_rate,
       l.latest_redemption_id, l.latest_redeemed_at, l.latest_voucher_code,
       b.best_campaign_id, b.best_campaign_redeemed
FROM t CROSS JOIN s LEFT JOIN l ON TRUE LEFT JOIN b ON TRUE
"""

SHOP_SCAN_COUNTS_SQL = """
SELECT s.id, s.shop_id, s.shop_name, s.province, s.region, s.area, s.created_at,
       (SELECT count(*) FROM redemptions r WHERE r.shop_id = s.shop_id) AS scan_count
FROM shops s
"""

CAMPAIGN_STATS_SQL = """
WITH k AS (SELECT DISTINCT target AS campaign_id FROM api_requests
           WHERE route IN ('campaigns.update', 'campaigns.expire', 'campaigns.delete')
             AND target IS NOT NULL)
SELECT k.campaign_id,
       count(v.id) AS total,
       count(v.id) FILTER (WHERE v.claim_status = 'redeemed') AS redeemed,
       count(v.id) FILTER (WHERE v.claim_status = 'expired') AS expired,
       count(v.id) FILTER (WHERE v.claim_status = 'claimed') AS claimed
FROM k LEFT JOIN vouchers v ON v.campaign_id = k.campaign_id
GROUP BY k.campaign_id
"""

CAMPAIGN_FUNNEL_SQL = """
SELECT campaign_id, count(*) AS total_claims,
       count(*) FILTER (WHERE claim_status = 'redeemed') AS total_redeemed,
       count(*) FILTER (WHERE claim_status = 'expired') AS total_expired,
       count(*) FILTER (WHERE claim_status = 'claimed') AS total_pending
FROM vouchers GROUP BY campaign_id
"""

CAMPAIGN_PLATFORMS_SQL = f"""
WITH g AS (
  SELECT campaign_id,
         CASE WHEN platform IS NULL OR platform = '' THEN 'other' ELSE platform END AS platform,
         count(*) AS claims, count(*) FILTER (WHERE claim_status = 'redeemed') AS redeemed
  FROM vouchers GROUP BY 1, 2)
SELECT campaign_id, platform, claims, redeemed, {pct_sql('redeemed', 'claims')} AS conversion_rate FROM g
"""

CAMPAIGN_TREND_SQL = """
SELECT campaign_id, CAST(created_at AS DATE) AS day, count(*) AS claims,
       count(*) FILTER (WHERE claim_status = 'redeemed') AS redemptions
FROM vouchers WHERE created_at >= TIMESTAMP '2023-12-02 00:00:00'
GROUP BY 1, 2
"""

CAMPAIGN_REGIONS_SQL = """
SELECT v.campaign_id, s.province, s.region, s.area, count(*) AS redemption_count
FROM redemptions r
JOIN shops s ON s.shop_id = r.shop_id
JOIN vouchers v ON v.claim_id = r.claim_id
WHERE s.province IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

TABLE_COUNTS_SQL = """
SELECT 'reps' AS name, count(*) AS row_count FROM staff WHERE role IN ('rep', 'sales_distributor')
UNION ALL SELECT 'shops', count(*) FROM shops
UNION ALL SELECT 'activity_logs', count(*) FROM activity_logs
UNION ALL SELECT 'redemptions', count(*) FROM redemptions
"""

TOP_REGIONS_SQL = """
WITH g AS (
  SELECT s.province, s.region, count(DISTINCT s.id) AS shop_count, count(r.id) AS redemption_count
  FROM shops s LEFT JOIN redemptions r ON r.shop_id = s.shop_id
  WHERE s.province IS NOT NULL
  GROUP BY s.province, s.region)
SELECT CAST(row_number() OVER (ORDER BY redemption_count DESC, province ASC, region ASC NULLS LAST) AS INTEGER) AS rank,
       province, region, shop_count, redemption_count
FROM g
ORDER BY redemption_count DESC, province ASC, region ASC NULLS LAST
LIMIT 10
"""

LATEST_SALE_SQL = """
WITH code AS (SELECT claim_id, arg_min(voucher_code, id) AS voucher_code FROM vouchers GROUP BY claim_id)
SELECT r.redemption_id, r.redeemed_at, code.voucher_code
FROM redemptions r JOIN code ON code.claim_id = r.claim_id
WHERE r.final_status = 'redeemed'
ORDER BY r.redeemed_at DESC NULLS FIRST, r.redemption_id ASC
LIMIT 1
"""

BEST_CAMPAIGN_SQL = """
SELECT campaign_id, count(*) AS redemption_count
FROM vouchers WHERE claim_status = 'redeemed'
GROUP BY campaign_id ORDER BY 2 DESC, 1 ASC LIMIT 1
"""

REP_SHOP_PERFORMANCE_SQL = """
WITH r AS (SELECT shop_id, count(*) AS n,
                  count(*) FILTER (WHERE final_status = 'redeemed') AS c
           FROM redemptions GROUP BY shop_id)
SELECT s.created_by_rep_id AS rep_id, any_value(u.username) AS username, count(*) AS shops,
       count(s.qr_identifier) AS qr_linked, coalesce(sum(r.n), 0) AS redemption_rows,
       coalesce(sum(r.c), 0) AS confirmed
FROM shops s
LEFT JOIN r ON r.shop_id = s.shop_id
LEFT JOIN staff u ON u.id = s.created_by_rep_id
WHERE s.created_by_rep_id IS NOT NULL
GROUP BY s.created_by_rep_id
"""

SMS_FAILURE_DAILY_SQL = f"""
WITH g AS (SELECT CAST(created_at AS DATE) AS day, sms_type, count(*) AS messages,
                  count(*) FILTER (WHERE status = 'failed') AS failed
           FROM sms_logs GROUP BY 1, 2)
SELECT day, sms_type, messages, failed, {pct_sql('failed', 'messages')} AS failure_rate FROM g
"""

TERRITORY_COVERAGE_SQL = """
WITH a AS (SELECT DISTINCT province, region, unnest(areas) AS area FROM territories),
r AS (SELECT shop_id, count(*) AS n FROM redemptions GROUP BY shop_id),
s AS (SELECT s.province, s.region, s.area, count(*) AS shops, coalesce(sum(r.n), 0) AS redemption_rows
      FROM shops s LEFT JOIN r ON r.shop_id = s.shop_id GROUP BY 1, 2, 3)
SELECT a.province, a.region, a.area, coalesce(s.shops, 0) AS shops,
       coalesce(s.redemption_rows, 0) AS redemption_rows
FROM a LEFT JOIN s ON s.province = a.province AND s.region = a.region AND s.area = a.area
"""

CAMPAIGN_BUDGET_BURN_SQL = f"""
WITH d AS (
  SELECT v.campaign_id, CAST(r.redeemed_at AS DATE) AS day, count(*) AS redemptions
  FROM redemptions r JOIN vouchers v ON v.claim_id = r.claim_id
  WHERE r.final_status = 'redeemed' AND r.redeemed_at IS NOT NULL
  GROUP BY 1, 2),
c AS (
  SELECT campaign_id, budget,
         coalesce(TRY_CAST(nullif(regexp_extract(coalesce(voucher_value, ''),
                  '^\\s*([+-]?(\\d+\\.?\\d*|\\.\\d+))', 1), '') AS DECIMAL(28, 8)), 0) AS value
  FROM campaigns WHERE budget > 0),
k AS (
  SELECT d.campaign_id, d.day, d.redemptions,
         sum(d.redemptions) OVER (PARTITION BY d.campaign_id ORDER BY d.day) AS cumulative,
         c.budget, c.value
  FROM d JOIN c ON c.campaign_id = d.campaign_id),
m AS (SELECT *, round(CAST(cumulative AS DECIMAL(20, 0)) * value, 2) AS spent FROM k)
SELECT campaign_id, day, redemptions, CAST(cumulative AS BIGINT) AS cumulative,
       CAST(spent AS DOUBLE) AS spent,
       {pct_sql('CAST(spent * 100 AS BIGINT)', 'CAST(budget * 100 AS BIGINT)')} AS budget_pct
FROM m
"""

_LOCAL_MOBILE = ("regexp_replace(regexp_replace(coalesce(COL, ''), '[\\s\\x{0B}\\x{85}\\p{Z}-]+', '', 'g'), "
                 "'^\\+?94', '0')")


def local_mobile_sql(c: str) -> str:
    return _LOCAL_MOBILE.replace("COL", c)


CUSTOMER_CLAIM_HISTORY_SQL = f"""
SELECT {local_mobile_sql('customer_mobile')} AS mobile, count(*) AS claims,
       count(*) FILTER (WHERE claim_status = 'redeemed') AS redeemed,
       count(DISTINCT campaign_id) AS campaigns,
       min(created_at) AS first_claim_at, max(created_at) AS last_claim_at
FROM vouchers GROUP BY 1
"""

CLAIM_DUPLICATES_AUDIT_SQL = f"""
SELECT {local_mobile_sql('customer_mobile')} AS mobile, ad_id, count(*) AS claims,
       count(DISTINCT campaign_id) AS campaigns, arg_min(claim_id, id) AS kept_claim_id
FROM vouchers GROUP BY 1, 2 HAVING count(*) >= 2
"""

VOUCHER_CODE_COLLISIONS_SQL = """
SELECT voucher_code, count(*) AS vouchers,
       count(*) FILTER (WHERE claim_status = 'claimed') AS open_vouchers,
       count(DISTINCT campaign_id) AS campaigns, arg_min(claim_id, id) AS scan_claim_id
FROM vouchers GROUP BY voucher_code HAVING count(*) >= 2
"""

QUERIES = {
    "conversion_funnel": CONVERSION_FUNNEL_SQL,
    "stream_daily_trend": DAILY_TREND_SQL,
    "platform_performance": PLATFORM_PERFORMANCE_SQL,
    "daily_trend": DAILY_TREND_SQL,
    "campaign_performance": CAMPAIGN_PERFORMANCE_SQL,
    "campaign_financials": CAMPAIGN_FINANCIALS_SQL,
    "executive_summary": EXECUTIVE_SUMMARY_SQL,
    "location_redemptions": LOCATION_REDEMPTIONS_SQL,
    "dashboard_summary": DASHBOARD_SUMMARY_SQL,
    "shop_scan_counts": SHOP_SCAN_COUNTS_SQL,
    "campaign_stats": CAMPAIGN_STATS_SQL,
    "campaign_funnel": CAMPAIGN_FUNNEL_SQL,
    "campaign_platforms": CAMPAIGN_PLATFORMS_SQL,
    "campaign_trend": CAMPAIGN_TREND_SQL,
    "campaign_regions": CAMPAIGN_REGIONS_SQL,
    "table_counts": TABLE_COUNTS_SQL,
    "top_regions": TOP_REGIONS_SQL,
    "latest_sale": LATEST_SALE_SQL,
    "best_campaign": BEST_CAMPAIGN_SQL,
    "rep_shop_performance": REP_SHOP_PERFORMANCE_SQL,
    "sms_failure_daily": SMS_FAILURE_DAILY_SQL,
    "territory_coverage": TERRITORY_COVERAGE_SQL,
    "campaign_budget_burn": CAMPAIGN_BUDGET_BURN_SQL,
    "customer_claim_history": CUSTOMER_CLAIM_HISTORY_SQL,
    "claim_duplicates_audit": CLAIM_DUPLICATES_AUDIT_SQL,
    "voucher_code_collisions": VOUCHER_CODE_COLLISIONS_SQL,
}
