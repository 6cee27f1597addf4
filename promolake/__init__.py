"""promolake: promotion and voucher analytics and lifecycle jobs on Apache Spark.

Reports (funnels, channel and territory breakdowns, trends, campaign finance),
column functions (mobile normalisation, code minting, territory codes), bulk
lifecycle jobs (claims, redemptions, expiry, back-office changes with their
cascades) and Structured Streaming versions of the lifecycle jobs, all written
as DataFrame plans.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
