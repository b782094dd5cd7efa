"""crumbline: retail sales and loyalty analytics for a bakery, built on PySpark.

The package ingests raw product, customer, membership and sales exports,
curates them into four clean tables with data-quality rules and a
quarantine, publishes them atomically, and answers reporting questions
(spend, visits, favourite products, purchases around a membership start,
loyalty points, dashboard KPIs) as DataFrame plans that Catalyst optimises.

Layout:

* ``functions``  - Column expressions (text cleaning, time parsing, money).
* ``operators``  - reusable DataFrame operators (keep-first de-duplication,
  gap-free ids, name groups, size-checked broadcast, rule evaluation).
* ``sources``    - readers and writers (CSV, JSON arrays, HTML tables,
  HTTP landing, JDBC export).
* ``plans``      - curation, checks, publishing, reports and audits.
* ``streaming``  - Structured Streaming jobs over arriving sales pages.
* ``jobs``       - one ``(spark, base_dir)`` function per named job.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
