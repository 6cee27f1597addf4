"""Staff roles: labels, id prefixes, default permissions and route access lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The eleven current staff roles.
STAFF_ROLES = [
    "admin", "sys_admin", "sales_distributor",
    "digital_marketing_manager", "digital_content_specialist",
    "digital_media_performance_manager", "social_media_influencer_strategist",
    "crm_data_analyst", "digital_marketing_intern",
    "area_sales_manager", "field_sales_manager",
]

# Display labels per role.
ROLE_LABELS = {
    "admin": "System Administrator",
    "sys_admin": "System Administrator",
    "sales_distributor": "Sales Distributor",
    "digital_marketing_manager": "Digital Marketing Manager",
    "digital_content_specialist": "Digital Content Specialist",
    "digital_media_performance_manager": "Digital Media & Performance Manager",
    "social_media_influencer_strategist": "Social Media & Influencer Strategist",
    "crm_data_analyst": "CRM & Data Analyst",
    "digital_marketing_intern": "Digital Marketing Intern",
    "area_sales_manager": "Area Sales Manager",
    "field_sales_manager": "Field Sales Manager",
}

# Employee id prefixes per role; distributors use SD-<territory code>- instead.
ROLE_PREFIXES = {
    "admin": "SYS-",
    "sys_admin": "SYS-",
    "digital_marketing_manager": "DMM-",
    "digital_content_specialist": "DCS-",
    "digital_media_performance_manager": "DMPM-",
    "social_media_influencer_strategist": "SMIS-",
    "crm_data_analyst": "CDA-",
    "digital_marketing_intern": "DMI-",
    "area_sales_manager": "ASM-",
    "field_sales_manager": "FSM-",
}

PERMISSION_FLAGS = ["users", "shops", "activity", "campaigns", "stats", "roi"]

# Default permission flags per role, in the order of PERMISSION_FLAGS.
DEFAULT_PERMISSIONS = {
    "admin": (True, True, True, True, True, True),
    "sys_admin": (True, True, True, True, True, True),
    "digital_marketing_manager": (False, True, True, True, True, True),
    "digital_content_specialist": (False, False, False, True, True, False),
    "digital_media_performance_manager": (False, False, False, True, True, True),
    "social_media_influencer_strategist": (False, False, False, True, False, False),
    "crm_data_analyst": (False, True, True, False, True, True),
    "digital_marketing_intern": (False, False, False, False, True, False),
    "sales_distributor": (False, False, False, False, False, False),
    "area_sales_manager": (True, True, True, False, True, False),
    "field_sales_manager": (True, True, True, False, True, False),
}

FIELD_MANAGERS = ["area_sales_manager", "field_sales_manager"]

# Roles each field manager may create.
CREATABLE_BY = {
    "area_sales_manager": ["field_sales_manager", "sales_distributor"],
    "field_sales_manager": ["sales_distributor"],
}

# Back-office route groups and the roles allowed to call them.
MARKETING_STAFF = [
    "admin", "sys_admin", "digital_marketing_manager", "digital_content_specialist",
    "digital_media_performance_manager", "social_media_influencer_strategist",
    "crm_data_analyst", "digital_marketing_intern",
]
MANAGERS = ["admin", "sys_admin", "area_sales_manager", "field_sales_manager"]
PUBLIC = None  # marker: no sign-in needed

ROUTE_ROLES = {
    "auth.login": PUBLIC,
    "shops.create": STAFF_ROLES,
    "shops.map_qr": STAFF_ROLES,
    "shops.delete": STAFF_ROLES,
    "campaigns.create": MARKETING_STAFF,
    "campaigns.update": MARKETING_STAFF,
    "campaigns.expire": MARKETING_STAFF,
    "campaigns.delete": MARKETING_STAFF,
    "users.update_me": [*STAFF_ROLES, "rep"],  # whoever is signed in, accounts not yet migrated too
    "users.create": MANAGERS,
    "users.permissions": MANAGERS,
    "users.delete": MANAGERS,
    "users.purge": ["admin", "sys_admin"],
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def role_label(role) -> Column:
    """Display label of a role; an unknown role keeps its raw value."""
    pairs = []
    for name, label in ROLE_LABELS.items():
        pairs += [F.lit(name), F.lit(label)]
    r = _col(role)
    return F.coalesce(F.try_element_at(F.create_map(*pairs), r), r)


def role_prefix(role) -> Column:
    pairs = []
    for name, prefix in ROLE_PREFIXES.items():
        pairs += [F.lit(name), F.lit(prefix)]
    return F.try_element_at(F.create_map(*pairs), _col(role))


def is_current_role(role) -> Column:
    return F.coalesce(_col(role).isin(STAFF_ROLES), F.lit(False))


def default_flag(role, flag: str) -> Column:
    """Default value of one permission flag for a role (false for unknown roles)."""
    idx = PERMISSION_FLAGS.index(flag)
    allowed = [r for r, flags in DEFAULT_PERMISSIONS.items() if flags[idx]]
    return F.coalesce(_col(role).isin(allowed), F.lit(False))


def default_permissions_json(role) -> Column:
    """Default permission object of a role as JSON text with sorted keys."""
    flags = sorted(PERMISSION_FLAGS)
    return F.to_json(F.create_map(*[x for f in flags for x in (F.lit(f), default_flag(role, f))]))


def route_access_table(spark: SparkSession) -> DataFrame:
    """(route, role) pairs that are allowed; public routes have role NULL.

    A fixed table of at most 13 × 11 rows, safe to broadcast.
    """
    rows = []
    for route, roles in ROUTE_ROLES.items():
        if roles is PUBLIC:
            rows.append((route, None, True))
        else:
            rows.extend((route, r, False) for r in roles)
    schema = T.StructType([T.StructField("route", T.StringType()),
                           T.StructField("role", T.StringType()),
                           T.StructField("public", T.BooleanType())])
    return spark.createDataFrame(rows, schema)
