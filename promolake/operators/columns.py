"""Column jobs: each adds derived columns with native expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolake.functions import roles
from promolake.functions.codes import keyed_digits, platform_prefix, timed_id
from promolake.functions.locations import location_prefix
from promolake.functions.mobiles import gateway_mobile, local_mobile, mobile_form_valid
from promolake.functions.numbers import epoch_millis
from promolake.operators.ranking import with_rank_in_small_groups

DEFAULT_BASE_URL = "https://offers.example-promo.test/"
DEFAULT_CODE_SEED = "promolake-default-seed"


def normalize_claim_mobiles(requests: DataFrame) -> DataFrame:
    """Stored local form of each typed mobile plus whether the claim form accepts it."""
    return requests.select("request_id", local_mobile("customer_mobile").alias("mobile"),
                           mobile_form_valid("customer_mobile").alias("form_valid"))


def shop_sms_recipients(shops: DataFrame) -> DataFrame:
    """Gateway recipient form of every shop owner's mobile."""
    return shops.select("id", gateway_mobile("owner_mobile").alias("recipient"))


def shop_location_prefixes(shops: DataFrame) -> DataFrame:
    """Two-part territory code of every shop's province and region."""
    return shops.select("id", location_prefix("province", "region").alias("prefix"))


def qr_manifest(shops: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """QR payload URL and image file name for every shop (slug is not encoded)."""
    base = base_url[:-1] if base_url.endswith("/") else base_url
    return shops.select(
        "id",
        F.concat(F.lit(base + "/store-verify.html?shop="), F.col("qr_slug")).alias("payload"),
        F.concat(F.col("shop_id"), F.lit(".png")).alias("file_name"))


def effective_permissions(staff: DataFrame) -> DataFrame:
    """Role label and the six effective permission flags of every staff member.

    Managers always get their role defaults. Others use their stored object
    when it is a JSON object (a flag is on only if its key holds true), else
    the defaults. There is no per-key merge.
    """
    perm = F.col("permissions")
    is_object = F.json_object_keys(perm).isNotNull()
    use_stored = is_object & ~F.col("role").isin(roles.FIELD_MANAGERS)
    flags = []
    for flag in roles.PERMISSION_FLAGS:
        # Read as a boolean: the text "true" is not true.
        stored = F.coalesce(F.from_json(perm, f"{flag} boolean")[flag], F.lit(False))
        flags.append(F.when(use_stored, stored).otherwise(roles.default_flag("role", flag)).alias(flag))
    return staff.select("id", roles.role_label("role").alias("role_label"), *flags)


def mint_codes(requests: DataFrame, seed: str = DEFAULT_CODE_SEED,
               platform: str = "platform", width: int = 6) -> DataFrame:
    """Prefix, claim id and voucher code for each request, from its platform and ts.

    claim_id is prefix + 'CLM' + epoch milliseconds, with '-n' for the n-th
    request (by request_id) sharing prefix and millisecond. Codes are digits
    keyed on the request id, so a rerun mints the same code.
    """
    base = requests.select(
        "request_id", platform_prefix(platform).alias("prefix"),
        epoch_millis("ts").alias("__ms"))
    # One group is one prefix within one millisecond: small by construction.
    ranked = with_rank_in_small_groups(base, ["prefix", "__ms"], [F.col("request_id").asc()], name="__n")
    return ranked.select(
        "request_id", "prefix",
        timed_id(F.concat(F.col("prefix"), F.lit("CLM")), F.col("__ms"), F.col("__n")).alias("claim_id"),
        F.concat(F.col("prefix"), keyed_digits(seed, F.col("request_id"), width, "voucher"))
        .alias("voucher_code"))


def code_seed(spark) -> str:
    """The secret code seed from ``spark.promolake.codeSeed`` (a default for local runs)."""
    return spark.conf.get("spark.promolake.codeSeed", DEFAULT_CODE_SEED)


def missing(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | (c == "")
