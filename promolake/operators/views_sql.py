"""Reference SQL (DuckDB dialect) for listings, lookups, scopes and column jobs.

Tables are views named after the tables; parameters take their defaults.
"""

from promolake.functions import roles
from promolake.operators.lifecycle_sql import location_prefix_sql
from promolake.operators.reports_sql import local_mobile_sql

_WS = "[\\s\\x{0B}\\x{85}\\p{Z}]"

LIST_CAMPAIGNS_SQL = """
SELECT row_number() OVER (ORDER BY created_at DESC NULLS FIRST, campaign_id, id) AS position,
       id, campaign_id, campaign_name, status, start_date, end_date, created_at
FROM campaigns
"""

ACTIVE_CAMPAIGNS_SQL = """
SELECT row_number() OVER (ORDER BY created_at DESC NULLS FIRST, campaign_id, id) AS position,
       id, campaign_id, campaign_name, start_date, end_date, created_at
FROM campaigns WHERE status = 'active' AND end_date > TIMESTAMP '2024-01-01 00:00:00'
"""

LIST_SMS_LOGS_SQL = """
SELECT row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id) AS position,
       id, recipient_mobile, message, sms_type, related_id, status, created_at
FROM sms_logs
"""

ACTIVITY_FEED_SQL = """
SELECT row_number() OVER (ORDER BY a.created_at DESC NULLS FIRST, a.id) AS position,
       a.id, a.action, a.detail, a.created_at, u.username AS performed_by, s.shop_id, s.shop_name
FROM activity_logs a LEFT JOIN staff u ON u.id = a.user_id LEFT JOIN shops s ON s.id = a.shop_id
"""

REGISTRATION_LOG_SQL = """
SELECT s.id, s.shop_id, s.shop_name, s.owner_mobile, s.nic_number, s.qr_slug, s.qr_identifier,
       s.created_at, u.username AS rep_name, u.id AS rep_id
FROM shops s LEFT JOIN staff u ON u.id = s.created_by_rep_id
"""

USER_PROFILES_SQL = """
SELECT id, username, employee_id, role, province, region, area, permissions, created_at
FROM staff WHERE id IN (SELECT actor_id FROM api_requests WHERE actor_id IS NOT NULL)
"""

LOOKUP_CAMPAIGNS_SQL = """
WITH k AS (SELECT DISTINCT campaign_id AS key FROM claim_requests WHERE campaign_id IS NOT NULL)
SELECT k.key, c.id IS NOT NULL AS found, c.id, c.campaign_name, c.status, c.end_date
FROM k LEFT JOIN campaigns c ON c.campaign_id = k.key
"""

LOOKUP_SHOPS_SQL = """
WITH k AS (SELECT DISTINCT shop_slug AS key FROM redemption_requests WHERE shop_slug IS NOT NULL)
SELECT k.key, s.id IS NOT NULL AS found, s.id, s.shop_id, s.shop_name
FROM k LEFT JOIN shops s ON s.qr_slug = k.key
"""

SHOPS_IN_SCOPE_SQL = """
SELECT v.id AS viewer_id, s.id AS shop_id
FROM staff v JOIN shops s
  ON (coalesce(v.province, '') = '' OR v.province = s.province)
 AND (coalesce(v.region, '') = '' OR v.region = s.region)
 AND (coalesce(v.area, '') = '' OR v.area = s.area)
WHERE v.role = 'sales_distributor'
  AND NOT (coalesce(v.province, '') = '' AND coalesce(v.region, '') = '' AND coalesce(v.area, '') = '')
"""

USERS_IN_SCOPE_SQL = """
SELECT v.id AS viewer_id, u.id AS user_id
FROM staff v JOIN staff u ON u.province = v.province
WHERE v.role = 'area_sales_manager' AND u.role IN ('field_sales_manager', 'sales_distributor')
UNION ALL
SELECT v.id, u.id
FROM staff v JOIN staff u ON u.province = v.province AND u.region = v.region
WHERE v.role = 'field_sales_manager' AND u.role = 'sales_distributor'
"""

_ROSTER = f"""
WITH p AS ({USERS_IN_SCOPE_SQL}),
m AS (SELECT p.viewer_id AS manager_id, p.user_id AS member_id, u.*
      FROM p JOIN staff u ON u.id = p.user_id
      WHERE p.viewer_id <> p.user_id
        AND u.role IN ('area_sales_manager', 'field_sales_manager', 'sales_distributor'))
"""

TEAM_ROSTER_SQL = _ROSTER + """
SELECT manager_id, member_id,
       CASE role WHEN 'area_sales_manager' THEN 'Area Sales Manager'
                 WHEN 'field_sales_manager' THEN 'Field Sales Manager'
                 ELSE 'Sales Distributor' END AS role_label,
       coalesce(nullif(concat_ws(' › ', nullif(province, ''), nullif(region, ''), nullif(area, '')), ''), '—')
         AS territory,
       count(*) OVER (PARTITION BY manager_id) AS team_size
FROM m
"""

SEARCH_TEAM_SQL = _ROSTER + """
SELECT manager_id, member_id FROM m
WHERE contains(lower(concat_ws('', username, employee_id, province, region, area)), 'ka')
"""

SEARCH_SHOPS_SQL = """
SELECT id, shop_name || ' (' || shop_id || ')' AS label FROM shops
WHERE contains(lower(shop_name || ' (' || shop_id || ')'), 'mart')
"""

RESOLVE_LOGIN_IDENTITY_SQL = """
WITH r AS (
  SELECT DISTINCT request_id,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
              THEN json_extract_string(body, '$.identifier') END AS identifier
  FROM api_requests WHERE route = 'auth.login'),
m AS (SELECT r.request_id, r.identifier,
             (SELECT min(s.id) FROM staff s
              WHERE r.identifier <> '' AND (s.username = r.identifier OR s.employee_id = r.identifier))
               AS user_id
      FROM r)
SELECT m.request_id, m.identifier, m.user_id,
       CASE WHEN m.user_id IS NULL THEN NULL
            WHEN s.username = m.identifier THEN 'username' ELSE 'employee_id' END AS matched_by
FROM m LEFT JOIN staff s ON s.id = m.user_id
"""


def _acl_values() -> str:
    rows = []
    for route, allowed in roles.ROUTE_ROLES.items():
        if allowed is roles.PUBLIC:
            rows.append(f"('{route}', NULL, true)")
        else:
            rows.extend(f"('{route}', '{r}', false)" for r in allowed)
    return ", ".join(rows)


AUDIT_ACCESS_SQL = f"""
WITH acl(route, role, public) AS (VALUES {_acl_values()}),
r AS (SELECT DISTINCT request_id, route, actor_id FROM api_requests),
a AS (SELECT r.request_id, r.route, s.id AS sid, s.role AS actor_role FROM r LEFT JOIN staff s ON s.id = r.actor_id)
SELECT a.request_id, a.route, a.actor_role,
       CASE WHEN EXISTS (SELECT 1 FROM acl WHERE acl.route = a.route AND acl.public) THEN 'allowed'
            WHEN a.sid IS NULL THEN 'unauthenticated'
            WHEN EXISTS (SELECT 1 FROM acl WHERE acl.route = a.route AND acl.role = a.actor_role) THEN 'allowed'
            ELSE 'forbidden' END AS decision
FROM a
"""

FLATTEN_TERRITORIES_SQL = """
SELECT DISTINCT province, region, area FROM (SELECT province, region, unnest(areas) AS area FROM territories)
"""

VALIDATE_SHOP_TERRITORIES_SQL = f"""
WITH a AS ({FLATTEN_TERRITORIES_SQL}),
f AS (SELECT s.id, s.shop_id,
             CASE WHEN NOT EXISTS (SELECT 1 FROM a WHERE a.province = s.province) THEN 'province'
                  WHEN NOT EXISTS (SELECT 1 FROM a WHERE a.province = s.province AND a.region = s.region)
                    THEN 'region'
                  WHEN NOT EXISTS (SELECT 1 FROM a WHERE a.province = s.province AND a.region = s.region
                                                     AND a.area = s.area) THEN 'area' END AS failed_level
      FROM shops s)
SELECT * FROM f WHERE failed_level IS NOT NULL
"""

SHOP_SMS_RECIPIENTS_SQL = f"""
SELECT id,
       regexp_replace(regexp_replace(regexp_replace(owner_mobile, '[{_WS[1:-1]}-]+', '', 'g'),
                                     '^\\+94', '94'), '^0', '94') AS recipient
FROM shops
"""

LOCATION_PREFIXES_SQL = f"""
SELECT id, {location_prefix_sql('province', 'region')} AS prefix FROM shops
"""

QR_MANIFEST_SQL = """
SELECT id, 'https://offers.example-promo.test/store-verify.html?shop=' || qr_slug AS payload,
       shop_id || '.png' AS file_name
FROM shops
"""

NORMALIZE_CLAIM_MOBILES_SQL = f"""
SELECT DISTINCT request_id, {local_mobile_sql('customer_mobile')} AS mobile,
       coalesce(regexp_full_match(regexp_replace(customer_mobile, '^{_WS}+|{_WS}+$', '', 'g'),
                                  '0[0-9]{{9}}'), false) AS form_valid
FROM claim_requests
"""


def _effective_permissions_sql() -> str:
    labels = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in roles.ROLE_LABELS.items())
    flags = []
    for i, flag in enumerate(roles.PERMISSION_FLAGS):
        on = [r for r, f in roles.DEFAULT_PERMISSIONS.items() if f[i]]
        default = f"coalesce(role IN ({', '.join(repr(r) for r in on)}), false)"
        stored = f"coalesce(json_extract_string(permissions, '$.{flag}') = 'true', false)"
        flags.append(f"CASE WHEN use_stored THEN {stored} ELSE {default} END AS {flag}")
    return f"""
WITH s AS (SELECT *, coalesce(json_valid(permissions) AND json_type(permissions) = 'OBJECT', false)
                     AND NOT coalesce(role IN ('area_sales_manager', 'field_sales_manager'), false) AS use_stored
           FROM staff)
SELECT id, coalesce(CASE role {labels} END, role) AS role_label,
       {', '.join(flags)}
FROM s
"""


EFFECTIVE_PERMISSIONS_SQL = _effective_permissions_sql()

RESOLVE_CLAIM_CAMPAIGNS_SQL = """
WITH r AS (SELECT DISTINCT request_id, ts, campaign_id FROM claim_requests),
x AS (SELECT r.*,
             EXISTS (SELECT 1 FROM campaigns c WHERE c.campaign_id = r.campaign_id AND c.status = 'active'
                                                 AND c.end_date > r.ts) AS live,
             (SELECT arg_max(c.campaign_id, (c.created_at IS NOT NULL, c.created_at, c.id))
              FROM campaigns c WHERE c.status = 'active' AND c.end_date > r.ts) AS fallback
      FROM r)
SELECT request_id, CASE WHEN live THEN campaign_id ELSE fallback END AS resolved_campaign_id,
       NOT coalesce((CASE WHEN live THEN campaign_id ELSE fallback END) = campaign_id, false) AS fell_back
FROM x
"""

QUERIES = {
    "list_campaigns": LIST_CAMPAIGNS_SQL,
    "active_campaigns": ACTIVE_CAMPAIGNS_SQL,
    "list_sms_logs": LIST_SMS_LOGS_SQL,
    "activity_feed": ACTIVITY_FEED_SQL,
    "registration_log": REGISTRATION_LOG_SQL,
    "user_profiles": USER_PROFILES_SQL,
    "lookup_campaigns": LOOKUP_CAMPAIGNS_SQL,
    "lookup_shops": LOOKUP_SHOPS_SQL,
    "shops_in_scope": SHOPS_IN_SCOPE_SQL,
    "users_in_scope": USERS_IN_SCOPE_SQL,
    "team_roster": TEAM_ROSTER_SQL,
    "search_team": SEARCH_TEAM_SQL,
    "search_shops": SEARCH_SHOPS_SQL,
    "resolve_login_identity": RESOLVE_LOGIN_IDENTITY_SQL,
    "audit_access": AUDIT_ACCESS_SQL,
    "flatten_territories": FLATTEN_TERRITORIES_SQL,
    "validate_shop_territories": VALIDATE_SHOP_TERRITORIES_SQL,
    "shop_sms_recipients": SHOP_SMS_RECIPIENTS_SQL,
    "location_prefixes": LOCATION_PREFIXES_SQL,
    "qr_manifest": QR_MANIFEST_SQL,
    "normalize_claim_mobiles": NORMALIZE_CLAIM_MOBILES_SQL,
    "effective_permissions": EFFECTIVE_PERMISSIONS_SQL,
    "resolve_claim_campaigns": RESOLVE_CLAIM_CAMPAIGNS_SQL,
}
