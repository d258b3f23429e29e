"""churnkit: subscription-retention analytics on Apache Spark.

The library turns four raw tables of a subscription business (customers,
product-usage logs, support tickets and churn labels) into a cleaned,
per-customer KPI table, explores it, trains a gradient-boosted churn model
and scores customers into risk tiers.  Every step is a Spark job: operators
are ``DataFrame -> DataFrame`` functions, and jobs in :mod:`churnkit.plans`
and :mod:`churnkit.streaming` compose them over a folder of landed tables.
"""

from churnkit.config import DEFAULT_AS_OF

__all__ = ["DEFAULT_AS_OF"]
