"""ledgerline: sales-warehouse analytics on Spark.

Loads and audits a sales star schema (customers, products, reps, orders,
lines, returns, quotas, assignments, promotions) and computes revenue and
margin KPIs, quota attainment, return rates, RFM segments, rankings, trends
and a three-tier set of reporting views as DataFrame functions.

Entry points:

* :func:`ledgerline.sources.star.read_star` reads the raw tables.
* :mod:`ledgerline.plans` holds the reports as functions of a ``Star``.
* :mod:`ledgerline.jobs` wraps each report as ``job(spark, path)``.
"""
