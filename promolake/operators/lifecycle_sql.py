"""Reference SQL (DuckDB dialect) for the lifecycle jobs' outcomes and table changes.

Each statement replays the one-request-at-a-time rules with window functions
over the request feed, so tests can compare the bulk Spark plans with an
independent formulation.
"""

# Distinct requests of one route with the body kept only when it is a JSON object.
_ROUTE = """
SELECT DISTINCT request_id, ts, actor_id, target,
       CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j
FROM api_requests WHERE route = '{route}'
"""


def route_sql(route: str) -> str:
    return _ROUTE.format(route=route)


EXPIRE_CAMPAIGNS_SQL = """
WITH t AS (SELECT DISTINCT target FROM api_requests
           WHERE route = 'campaigns.expire' AND target IS NOT NULL)
SELECT v.id,
       CASE WHEN t.target IS NOT NULL THEN 'expired' ELSE v.claim_status END AS claim_status,
       CASE WHEN t.target IS NOT NULL THEN 'expired' ELSE v.expiry_status END AS expiry_status
FROM vouchers v LEFT JOIN t ON t.target = v.campaign_id
"""

AUTO_EXPIRE_CAMPAIGNS_SQL = """
WITH due AS (SELECT DISTINCT campaign_id FROM campaigns
             WHERE status = 'active' AND end_date <= TIMESTAMP '2024-01-01 00:00:00'),
f AS (SELECT v.*, d.campaign_id IS NOT NULL AND v.claim_status IS NOT NULL
                  AND v.claim_status <> 'redeemed' AS hit
      FROM vouchers v LEFT JOIN due d ON d.campaign_id = v.campaign_id)
SELECT id, CASE WHEN hit THEN 'expired' ELSE claim_status END AS claim_status,
       CASE WHEN hit THEN 'expired' ELSE expiry_status END AS expiry_status
FROM f
"""

DELETE_CAMPAIGNS_SQL = f"""
WITH r AS ({route_sql('campaigns.delete')}),
a AS (SELECT r.*, coalesce(s.role = 'admin', false) AS allowed,
             EXISTS (SELECT 1 FROM campaigns c WHERE c.campaign_id = r.target) AS known
      FROM r LEFT JOIN staff s ON s.id = r.actor_id),
w AS (SELECT *, row_number() OVER (PARTITION BY target, allowed AND known ORDER BY ts, request_id) AS rn
      FROM a)
SELECT request_id,
       CASE WHEN NOT allowed THEN 'forbidden'
            WHEN NOT known OR rn <> 1 THEN 'not_found'
            ELSE 'deleted' END AS outcome
FROM w
"""

CREATE_CAMPAIGNS_SQL = f"""
WITH r AS ({route_sql('campaigns.create')}),
x AS (SELECT request_id, ts, json_extract_string(j, '$.campaign_id') AS campaign_id,
             coalesce(json_extract_string(j, '$.campaign_id'), '') = ''
             OR coalesce(json_extract_string(j, '$.campaign_name'), '') = ''
             OR coalesce(json_extract_string(j, '$.start_date'), '') = ''
             OR coalesce(json_extract_string(j, '$.end_date'), '') = '' AS missing
      FROM r),
y AS (SELECT x.*, EXISTS (SELECT 1 FROM campaigns c WHERE c.campaign_id = x.campaign_id) AS stored
      FROM x),
z AS (SELECT y.*, row_number() OVER (PARTITION BY campaign_id, NOT missing AND NOT stored
                                     ORDER BY ts, request_id) AS rn
      FROM y)
SELECT request_id,
       CASE WHEN missing THEN 'missing_fields'
            WHEN stored OR rn <> 1 THEN 'duplicate_id'
            ELSE 'created' END AS outcome,
       campaign_id
FROM z
"""

PATCH_CAMPAIGNS_SQL = f"""
WITH r AS ({route_sql('campaigns.update')}),
m AS (SELECT r.* FROM r WHERE EXISTS (SELECT 1 FROM campaigns c WHERE c.campaign_id = r.target)),
p AS (
  SELECT target,
         max(ts) AS last_ts,
         arg_max(json_extract_string(j, '$.campaign_name'), (ts, request_id))
           FILTER (WHERE coalesce(json_extract_string(j, '$.campaign_name'), '') <> '') AS campaign_name,
         count(*) FILTER (WHERE coalesce(json_extract_string(j, '$.campaign_name'), '') <> '') AS n_name,
         arg_max(json_extract_string(j, '$.status'), (ts, request_id))
           FILTER (WHERE coalesce(json_extract_string(j, '$.status'), '') <> '') AS status,
         count(*) FILTER (WHERE coalesce(json_extract_string(j, '$.status'), '') <> '') AS n_status,
         arg_max(TRY_CAST(json_extract_string(j, '$.end_date') AS TIMESTAMP), (ts, request_id))
           FILTER (WHERE coalesce(json_extract_string(j, '$.end_date'), '') <> '') AS end_date,
         count(*) FILTER (WHERE coalesce(json_extract_string(j, '$.end_date'), '') <> '') AS n_end,
         arg_max(json_extract_string(j, '$.description'), (ts, request_id))
           FILTER (WHERE coalesce(json_exists(j, '$.description'), false)) AS description,
         count(*) FILTER (WHERE coalesce(json_exists(j, '$.description'), false)) AS n_description,
         arg_max(TRY_CAST(json_extract_string(j, '$.voucher_limit') AS INTEGER), (ts, request_id))
           FILTER (WHERE coalesce(json_exists(j, '$.voucher_limit'), false)) AS voucher_limit,
         count(*) FILTER (WHERE coalesce(json_exists(j, '$.voucher_limit'), false)) AS n_limit,
         arg_max(TRY_CAST(json_extract_string(j, '$.budget') AS DECIMAL(10, 2)), (ts, request_id))
           FILTER (WHERE coalesce(json_exists(j, '$.budget'), false)) AS budget,
         count(*) FILTER (WHERE coalesce(json_exists(j, '$.budget'), false)) AS n_budget
  FROM m GROUP BY target)
SELECT c.id, c.campaign_id,
       CASE WHEN p.n_name > 0 THEN p.campaign_name ELSE c.campaign_name END AS campaign_name,
       CASE WHEN p.n_status > 0 THEN p.status ELSE c.status END AS status,
       CASE WHEN p.n_end > 0 THEN p.end_date ELSE c.end_date END AS end_date,
       CASE WHEN p.n_description > 0 THEN p.description ELSE c.description END AS description,
       CASE WHEN p.n_limit > 0 THEN p.voucher_limit ELSE c.voucher_limit END AS voucher_limit,
       CASE WHEN p.n_budget > 0 THEN p.budget ELSE c.budget END AS budget,
       coalesce(p.last_ts, c.updated_at) AS updated_at
FROM campaigns c LEFT JOIN p ON p.target = c.campaign_id
"""

QUERIES = {
    "expire_campaigns": EXPIRE_CAMPAIGNS_SQL,
    "auto_expire_campaigns": AUTO_EXPIRE_CAMPAIGNS_SQL,
    "delete_campaigns": DELETE_CAMPAIGNS_SQL,
    "create_campaigns": CREATE_CAMPAIGNS_SQL,
    "patch_campaigns": PATCH_CAMPAIGNS_SQL,
}


# ---------------------------------------------------------------- identifiers, shops and staff

def _known_codes_map() -> str:
    from promolake.functions.locations import KNOWN_PLACE_CODES
    pairs = ", ".join(f"'{k}': '{v}'" for k, v in KNOWN_PLACE_CODES.items())
    return "MAP {" + pairs + "}"


def place_code_sql(x: str) -> str:
    return (f"coalesce({_known_codes_map()}[{x}], "
            f"upper(substr(regexp_replace({x}, '[^A-Za-z]', '', 'g'), 1, 3)))")


def location_prefix_sql(p: str, r: str) -> str:
    return (f"CASE WHEN coalesce({p}, '') = '' OR coalesce({r}, '') = '' THEN 'GEN-GEN' "
            f"ELSE {place_code_sql(p)} || '-' || {place_code_sql(r)} END")


_SHOP_FIELDS = ["shop_name", "owner_mobile", "nic_number", "province", "region"]

ASSIGN_SHOP_IDS_SQL = f"""
WITH r AS ({route_sql('shops.create')}),
b AS (SELECT request_id, ts,
             {', '.join(f"json_extract_string(j, '$.{f}') AS {f}" for f in _SHOP_FIELDS)}
      FROM r),
reg AS (SELECT request_id, ts, {location_prefix_sql('province', 'region')} || '-' AS prefix FROM b
        WHERE coalesce(shop_name, '') <> '' AND coalesce(owner_mobile, '') <> ''
          AND coalesce(nic_number, '') <> ''),
top AS (SELECT regexp_extract(shop_id, '^SHP-(.*-)([0-9]+)$', 1) AS prefix,
               max(TRY_CAST(regexp_extract(shop_id, '^SHP-(.*-)([0-9]+)$', 2) AS DECIMAL(38, 0))) AS n
        FROM shops WHERE regexp_matches(shop_id, '^SHP-(.*-)([0-9]+)$') GROUP BY 1)
SELECT reg.request_id,
       'SHP-' || reg.prefix || printf('%06d', CAST(coalesce(top.n, 0) + row_number() OVER (
           PARTITION BY reg.prefix ORDER BY reg.ts, reg.request_id) AS BIGINT)) AS shop_id
FROM reg LEFT JOIN top ON top.prefix = reg.prefix
"""


def _role_prefix_case(role: str) -> str:
    from promolake.functions.roles import ROLE_PREFIXES
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in ROLE_PREFIXES.items())
    return f"CASE {role} {whens} END"


def _current_roles() -> str:
    from promolake.functions.roles import STAFF_ROLES
    return ", ".join(f"'{r}'" for r in STAFF_ROLES)


ASSIGN_EMPLOYEE_IDS_SQL = f"""
WITH r AS ({route_sql('users.create')}),
b AS (SELECT request_id, ts, json_extract_string(j, '$.role') AS role,
             json_extract_string(j, '$.province') AS province,
             json_extract_string(j, '$.region') AS region
      FROM r),
reg AS (SELECT request_id, ts,
               CASE WHEN role = 'sales_distributor'
                    THEN 'SD-' || {location_prefix_sql('province', 'region')} || '-'
                    ELSE {_role_prefix_case('role')} END AS prefix
        FROM b WHERE role IN ({_current_roles()})),
top AS (SELECT regexp_extract(employee_id, '^(.*-)([0-9]+)$', 1) AS prefix,
               max(TRY_CAST(regexp_extract(employee_id, '^(.*-)([0-9]+)$', 2) AS DECIMAL(38, 0))) AS n
        FROM staff WHERE regexp_matches(employee_id, '^(.*-)([0-9]+)$') GROUP BY 1)
SELECT reg.request_id,
       reg.prefix || printf('%06d', CAST(coalesce(top.n, 0) + row_number() OVER (
           PARTITION BY reg.prefix ORDER BY reg.ts, reg.request_id) AS BIGINT)) AS employee_id
FROM reg LEFT JOIN top ON top.prefix = reg.prefix
"""

LINK_QR_CODES_SQL = f"""
WITH r AS ({route_sql('shops.map_qr')}),
b AS (SELECT request_id, ts, json_extract_string(j, '$.shop_id') AS raw_sid,
             json_extract_string(j, '$.qr_identifier') AS qr FROM r),
c AS (SELECT b.*, coalesce(raw_sid, '') IN ('', '0') OR coalesce(qr, '') IN ('', '0') AS missing,
             EXISTS (SELECT 1 FROM shops s WHERE s.qr_identifier = b.qr) AS held,
             EXISTS (SELECT 1 FROM shops s WHERE s.id = TRY_CAST(b.raw_sid AS BIGINT)) AS shop_ok
      FROM b),
f AS (SELECT qr, min((ts, request_id)) AS first FROM c
      WHERE NOT missing AND NOT held AND shop_ok GROUP BY qr)
SELECT c.request_id,
       CASE WHEN c.missing THEN 'missing_fields'
            WHEN c.held OR (f.first IS NOT NULL AND (c.ts, c.request_id) > f.first) THEN 'qr_in_use'
            WHEN NOT c.shop_ok THEN 'shop_not_found'
            ELSE 'linked' END AS outcome
FROM c LEFT JOIN f ON f.qr = c.qr
"""

DELETE_SHOPS_SQL = f"""
WITH r AS ({route_sql('shops.delete')}),
a AS (SELECT r.request_id, r.ts, TRY_CAST(r.target AS BIGINT) AS tid, s.id IS NOT NULL AS present,
             coalesce(u.role = 'sales_distributor', false)
               AND NOT coalesce(r.actor_id = s.created_by_rep_id, false) AS forbidden
      FROM r LEFT JOIN shops s ON s.id = TRY_CAST(r.target AS BIGINT)
      LEFT JOIN staff u ON u.id = r.actor_id),
f AS (SELECT tid, min((ts, request_id)) AS first FROM a WHERE present AND NOT forbidden GROUP BY tid)
SELECT a.request_id,
       CASE WHEN NOT a.present THEN 'not_found'
            WHEN f.first IS NOT NULL AND (a.ts, a.request_id) > f.first THEN 'not_found'
            WHEN a.forbidden THEN 'forbidden'
            ELSE 'deleted' END AS outcome
FROM a LEFT JOIN f ON f.tid = a.tid
"""

DELETE_STAFF_SQL = f"""
WITH r AS ({route_sql('users.delete')}),
a AS (SELECT r.request_id, r.ts, TRY_CAST(r.target AS BIGINT) AS tid, t.id IS NOT NULL AS present,
             coalesce(t.role = 'admin' OR (t.role = 'sys_admin' AND NOT coalesce(u.role = 'admin', false)),
                      false) AS forbidden
      FROM r LEFT JOIN staff t ON t.id = TRY_CAST(r.target AS BIGINT)
      LEFT JOIN staff u ON u.id = r.actor_id),
f AS (SELECT tid, min((ts, request_id)) AS first FROM a WHERE present AND NOT forbidden GROUP BY tid)
SELECT a.request_id,
       CASE WHEN NOT a.present THEN 'not_found'
            WHEN f.first IS NOT NULL AND (a.ts, a.request_id) > f.first THEN 'not_found'
            WHEN a.forbidden THEN 'forbidden'
            ELSE 'deleted' END AS outcome
FROM a LEFT JOIN f ON f.tid = a.tid
"""

PURGE_NON_ADMINS_SQL = """
WITH gone AS (SELECT id FROM staff WHERE NOT coalesce(role = 'admin', false))
SELECT 'staff_deleted' AS item, count(*) AS count FROM gone
UNION ALL
SELECT 'activity_logs_deleted', count(*) FROM activity_logs WHERE user_id IN (SELECT id FROM gone)
UNION ALL
SELECT 'shops_unassigned', count(*) FROM shops
WHERE rep_id IN (SELECT id FROM gone) OR created_by_rep_id IN (SELECT id FROM gone)
"""

MIGRATE_LEGACY_STAFF_SQL = """
WITH s AS (
  SELECT id, username,
         CASE WHEN starts_with(employee_id, 'REP-') THEN 'SD-' || substr(employee_id, 5) ELSE employee_id END
           AS employee_id,
         CASE WHEN role = 'rep' THEN 'sales_distributor' ELSE role END AS role,
         province, region, area, permissions
  FROM staff),
flags AS (
  SELECT bool_or(coalesce(username = 'sysadmin', false)) AS has_sysadmin,
         bool_or(coalesce(employee_id = 'SYS-000001', false)) AS id_taken,
         min(id) FILTER (WHERE role = 'admin' AND coalesce(employee_id, '') = '') AS first_blank_admin,
         max(id) AS max_id
  FROM s),
t AS (
  SELECT s.id,
         CASE WHEN s.username = 'admin' AND NOT f.has_sysadmin THEN 'sysadmin' ELSE s.username END AS username,
         CASE WHEN NOT f.id_taken AND s.id = f.first_blank_admin THEN 'SYS-000001' ELSE s.employee_id END
           AS employee_id,
         s.role, s.province, s.region, s.area, s.permissions
  FROM s, flags f
  WHERE NOT (f.has_sysadmin AND coalesce(s.username = 'admin', false)))
SELECT * FROM t
UNION ALL
SELECT (SELECT max_id FROM flags) + 1, 'sysadmin', 'SYS-000001', 'admin', NULL, NULL, NULL, NULL
WHERE NOT EXISTS (SELECT 1 FROM t WHERE role = 'admin')
"""

QUERIES.update({
    "assign_shop_ids": ASSIGN_SHOP_IDS_SQL,
    "assign_employee_ids": ASSIGN_EMPLOYEE_IDS_SQL,
    "link_qr_codes": LINK_QR_CODES_SQL,
    "delete_shops": DELETE_SHOPS_SQL,
    "delete_staff": DELETE_STAFF_SQL,
    "purge_non_admins": PURGE_NON_ADMINS_SQL,
    "migrate_legacy_staff": MIGRATE_LEGACY_STAFF_SQL,
})


# ---------------------------------------------------------------- data quality and maintenance

def _constraint_sql() -> str:
    from promolake.operators.quality import (CHECKED_TABLES, DOMAINS, FOREIGN_KEYS, MAX_LENGTHS,
                                             UNIQUE)
    from promolake.sources.schemas import NOT_NULL
    parts = []
    for t in CHECKED_TABLES:
        for c in NOT_NULL.get(t, []):
            parts.append(f"SELECT '{t}' AS table_name, 'not_null:{c}' AS rule, id FROM {t} WHERE {c} IS NULL")
        for c, n in MAX_LENGTHS.get(t, {}).items():
            parts.append(f"SELECT '{t}', 'length:{c}', id FROM {t} WHERE length({c}) > {n}")
        for c, values in DOMAINS.get(t, {}).items():
            vals = ", ".join(f"'{v}'" for v in values)
            parts.append(f"SELECT '{t}', 'domain:{c}', id FROM {t} WHERE {c} NOT IN ({vals})")
        for c in UNIQUE.get(t, []):
            parts.append(f"SELECT '{t}', 'unique:{c}', id FROM {t} WHERE {c} IN "
                         f"(SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)")
    for child, col, parent, pcol in FOREIGN_KEYS:
        parts.append(f"SELECT '{child}', 'fk:{col}', id FROM {child} c WHERE {col} IS NOT NULL AND NOT EXISTS "
                     f"(SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{col})")
    return "\nUNION ALL\n".join(parts)


CONSTRAINT_VIOLATIONS_SQL = _constraint_sql()

PURGE_OLD_CLAIMS_SQL = """
WITH gone AS (SELECT * FROM vouchers WHERE created_at < TIMESTAMP '2023-08-01 00:00:00'),
kept AS (SELECT * FROM vouchers WHERE created_at IS NULL OR created_at >= TIMESTAMP '2023-08-01 00:00:00')
SELECT 'vouchers' AS table_name, count(*) AS rows_deleted FROM gone
UNION ALL
SELECT 'redemptions', count(*) FROM redemptions r
WHERE r.claim_id IN (SELECT claim_id FROM gone) AND r.claim_id NOT IN (SELECT claim_id FROM kept)
"""

QUERIES.update({
    "constraint_violations": CONSTRAINT_VIOLATIONS_SQL,
    "purge_old_claims": PURGE_OLD_CLAIMS_SQL,
})


# ---------------------------------------------------------------- redemptions

REDEEM_VOUCHERS_SQL = """
WITH r AS (SELECT DISTINCT request_id, ts, voucher_code, shop_slug FROM redemption_requests),
s AS (SELECT qr_slug, min(shop_id) AS shop_id FROM shops GROUP BY qr_slug),
vr AS (SELECT * FROM (SELECT v.*, row_number() OVER (PARTITION BY voucher_code ORDER BY id) AS rn
                      FROM vouchers v) WHERE rn = 1),
j AS (SELECT r.request_id, r.ts, s.qr_slug, s.shop_id, vr.id AS vid, vr.claim_id,
             CASE WHEN coalesce(r.voucher_code, '') = '' OR coalesce(r.shop_slug, '') = '' THEN 'missing_fields'
                  WHEN s.qr_slug IS NULL THEN 'shop_not_found'
                  WHEN vr.id IS NULL THEN 'voucher_not_found'
                  WHEN vr.claim_status = 'redeemed' THEN 'already_redeemed'
                  WHEN vr.claim_status = 'expired' OR vr.expiry_status = 'expired' THEN 'expired'
                  WHEN vr.claim_status = 'disabled' THEN 'disabled' END AS stage
      FROM r LEFT JOIN s ON s.qr_slug = r.shop_slug LEFT JOIN vr ON vr.voucher_code = r.voucher_code),
f AS (SELECT vid, min((ts, request_id)) AS first FROM j WHERE stage IS NULL GROUP BY vid),
o AS (SELECT j.request_id, j.ts,
             coalesce(j.stage, CASE WHEN (j.ts, j.request_id) = f.first THEN 'redeemed'
                                    ELSE 'already_redeemed' END) AS outcome,
             coalesce(j.stage, '') NOT IN ('missing_fields', 'shop_not_found') AS found_shop,
             j.claim_id, j.shop_id
      FROM j LEFT JOIN f ON f.vid = j.vid)
"""

REDEEM_VOUCHERS_OUTCOMES_SQL = REDEEM_VOUCHERS_SQL + """
SELECT request_id, outcome, CASE WHEN found_shop THEN claim_id END AS claim_id,
       CASE WHEN found_shop THEN shop_id END AS shop_id
FROM o
"""

REDEMPTION_OUTCOMES_DAILY_SQL = REDEEM_VOUCHERS_SQL + """
SELECT CAST(ts AS DATE) AS day, outcome, count(DISTINCT request_id) AS requests FROM o GROUP BY 1, 2
"""

QUERIES.update({
    "redeem_vouchers": REDEEM_VOUCHERS_OUTCOMES_SQL,
    "redemption_outcomes_daily": REDEMPTION_OUTCOMES_DAILY_SQL,
})
