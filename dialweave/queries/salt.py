"""Salt configuration for the pseudonymization queries."""

from __future__ import annotations

from pyspark.sql import SparkSession

SALT_SETTING = "spark.dialweave.secret.salt"
# This salt is public, so use it only to try the queries on synthetic data.
DEMO_SALT = "demo-salt:"


def get_session_salt(spark: SparkSession) -> str:
    return spark.conf.get(SALT_SETTING, DEMO_SALT)
