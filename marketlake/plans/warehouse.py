"""The warehouse build: staging views, then every mart, each stored whole.

The order fact is stored first and read back; the three marts that read it
(lifetime value, customer features, interactions) scan the stored copy, so
the six-way join runs once and the lineage of later marts starts at the
stored table. Marts that do not depend on each other are written as
concurrent Spark jobs from one session. Each mart replaces its earlier version; a rerun after a stop
rewrites every mart and ends in the same state as one clean run.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketlake.plans import marts
from marketlake.plans.staging import stage_all
from marketlake.sources.storage import publish_view, read_table, register_table, write_table

MART_NAMES = (
    "order_fact",
    "delivery_performance",
    "customer_lifetime_value",
    "customer_features",
    "seller_dimension",
    "product_features",
    "user_item_interactions",
)


class Warehouse:
    """Stored marts under one root folder: ``{root}/marts/{name}``.

    With ``namespace``, every stored mart is also registered in Spark's
    catalog as ``namespace.name`` for SQL users.
    """

    def __init__(self, spark: SparkSession, root: str, namespace: str | None = "analytics"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace

    def mart_path(self, name: str) -> str:
        return f"{self.root}/marts/{name}"

    def read_mart(self, name: str) -> DataFrame:
        return read_table(self.spark, self.mart_path(name))

    def _store(self, name: str, df: DataFrame, tag: str = "") -> DataFrame:
        write_table(df, self.mart_path(name), tag=tag)
        if self.namespace:
            register_table(self.spark, self.namespace, name, self.mart_path(name))
        return self.read_mart(name)

    def stage(self, raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Staged relations of the raw tables, also published as SQL views."""
        staged = stage_all(raw)
        for name, df in staged.items():
            publish_view(df, name)
        return staged

    def _store_all(self, marts_to_build: dict, workers: int, tag: str) -> None:
        """Write independent marts as concurrent Spark jobs; raise the first failure."""
        with ThreadPoolExecutor(max_workers=max(1, min(workers, len(marts_to_build)))) as pool:
            futures = [pool.submit(lambda n=name, b=build: self._store(n, b(), tag)) for name, build in marts_to_build.items()]
            for future in futures:
                future.result()

    def build(self, raw: dict[str, DataFrame], workers: int = 4, tag: str = "") -> DataFrame:
        """Build and store all seven marts; one row per mart with its row count.
        ``tag`` marks the stored versions, to tell later what they were built from.

        The order fact and the marts that do not read it are written first,
        as concurrent jobs; then the three marts that read the stored fact.
        Each write replaces its mart whole.
        """
        s = self.stage(raw)
        self._store_all(
            {
                "order_fact": lambda: marts.order_fact(
                    s["stg_order_items"], s["stg_orders"], s["stg_products"], s["stg_customers"],
                    s["stg_order_payments"], s["stg_order_reviews"], s["stg_sellers"],
                ),
                "delivery_performance": lambda: marts.delivery_performance(
                    s["stg_orders"], s["stg_order_items"], s["stg_sellers"], s["stg_customers"],
                    s["stg_geolocation"],
                ),
                "seller_dimension": lambda: marts.seller_dimension(
                    s["stg_sellers"], s["stg_marketing_qualified_leads"], s["stg_closed_deals"]
                ),
                "product_features": lambda: marts.product_features(
                    s["stg_products"], s["stg_product_category_name_translation"]
                ),
            },
            workers,
            tag,
        )
        fact = self.read_mart("order_fact")
        self._store_all(
            {
                "customer_lifetime_value": lambda: marts.customer_lifetime_value(fact),
                "customer_features": lambda: marts.customer_features(fact),
                "user_item_interactions": lambda: marts.user_item_interactions(fact),
            },
            workers,
            tag,
        )
        counts = [(name, self.read_mart(name).count()) for name in MART_NAMES]
        schema = T.StructType(
            [T.StructField("mart_name", T.StringType()), T.StructField("row_count", T.LongType())]
        )
        return self.spark.createDataFrame(counts, schema)
