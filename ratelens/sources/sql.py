"""SQL over result tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def sql_over(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Run a Spark SQL query, common table expressions included, that sees ``tables`` by name.

    ``sql_over(spark, "SELECT city FROM markets WHERE total_reviews > 100", markets=df)``

    The names hold for this query alone: the session's own views stay as they were.
    """
    views = {name: f"{name}_{uuid.uuid4().hex}" for name in tables}
    named = ", ".join(f"`{name}` AS (SELECT * FROM `{view}`)" for name, view in views.items())
    query = query.strip().rstrip(";")
    try:
        for name, view in views.items():
            tables[name].createOrReplaceTempView(view)
        return spark.sql(f"WITH {named}\n({query}\n)" if named else query)
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)
