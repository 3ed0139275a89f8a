"""shelflake: turn landed snapshots of a ranked product listing into an analytics lake with Spark.

Layers
------
* Bronze: one raw row per product card extracted from a landed HTML page.
* Silver: typed, cleaned card rows.
* Gold: per-run publisher, author and book dimensions plus a ranking fact.

Every step is a ``DataFrame -> DataFrame`` function; reading and writing stay at the edges
(:mod:`shelflake.sources`), and :mod:`shelflake.plans` chains the steps into jobs.
"""

__all__ = ["session", "schemas"]
