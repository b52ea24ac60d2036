"""Jobs on the people behind the events."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from shoplytics.operators import identities
from shoplytics.plans.warehouse import NAMESPACE
from shoplytics.session import run_folder, warehouse_root
from shoplytics.sources.tables import RawTables, publish_table

SECRET_CONF = "spark.shoplytics.pseudonym.secret"


def customer_identities_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Devices, user ids and email addresses by customer, written as ``shop.customer_identities``."""
    found = identities.customer_identities(RawTables(spark, root).shop_events)
    return publish_table(found, out or warehouse_root(spark), "customer_identities", NAMESPACE)


def pseudonymize_events_job(spark: SparkSession, root: str, out: str | None = None, secret: str | None = None) -> DataFrame:
    """A copy of the clickstream for analysts outside the shop, written as a new table.

    The secret behind the tokens is ``secret``, else the session's ``spark.shoplytics.pseudonym.secret``. Without
    either, this run draws one and forgets it, so that its tokens can't be matched with those of other runs.
    """
    key = secret or spark.conf.get(SECRET_CONF, None) or secrets.token_hex(32)
    path = f"{out}/pseudonymous_events" if out else run_folder(spark, "pseudonymous_events")
    identities.pseudonymize_events(RawTables(spark, root).shop_events, key).write.parquet(path)
    return spark.read.parquet(path)
