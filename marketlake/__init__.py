"""marketlake: marketplace sales warehouse and analytics on Apache Spark.

The library turns raw marketplace extracts (orders, buyers, items, payments,
reviews, products, sellers, geolocation samples, marketing leads and won
deals) into staged relations, an order fact, feature marts for machine
learning, revenue and customer reports, and data-quality results.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's DataFrame API, so Catalyst plans, prunes and pushes down across the
whole pipeline and nothing passes through the Spark driver.

Sub-packages:

* :mod:`marketlake.sources`   - reading raw folders, CSV loading, stored tables
* :mod:`marketlake.functions` - column expressions (time parsing, distances)
* :mod:`marketlake.operators` - reusable rollups, feature steps, checks, sketches
* :mod:`marketlake.plans`     - staging, marts, reports, validation, ML, merges
* :mod:`marketlake.streaming` - Structured Streaming loads and rollups
* :mod:`marketlake.jobs`      - one entry point per job over a raw folder
"""

__version__ = "0.1.0"
