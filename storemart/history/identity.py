"""Identity resolution for customer accounts that have shared an email address."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.models.staging import stg_customers
from storemart.operators.components import connected_components
from storemart.operators.joins import lookup_join
from storemart.session import materialized

# An email used by more than this many accounts is treated as a placeholder and not matched on.
PLACEHOLDER_EMAIL_THRESHOLD = 10


def resolve_identities(
    records: DataFrame, max_accounts_per_email: int = PLACEHOLDER_EMAIL_THRESHOLD
) -> DataFrame:
    """Return each account with its identity group's ID (the lowest customer ID) and size.

    `records` holds current or historical `customer_id` and `email` pairs. Each account is linked
    only to the lowest ID sharing its email, which yields the same components as linking all pairs.
    """
    account_emails = materialized(
        stg_customers.clean(records.select("customer_id", "email")).distinct()
    )
    shared_emails = (
        account_emails.filter(F.col("email") != "")
        .groupBy("email")
        .agg(F.count("*").alias("holders"), F.min("customer_id").alias("first_holder"))
        .filter(F.col("holders").between(2, max_accounts_per_email))
    )
    edges = lookup_join(account_emails, shared_emails, "email", "inner").select(
        "customer_id", "first_holder"
    )
    non_root_accounts = connected_components(edges).toDF("customer_id", "group_id")

    accounts = (
        account_emails.select("customer_id")
        .distinct()
        .join(non_root_accounts, "customer_id", "left")
    )
    grouped = accounts.withColumn("group_id", F.coalesce("group_id", "customer_id"))
    non_root_counts = non_root_accounts.groupBy("group_id").agg(
        F.count("*").alias("followers")
    )
    return lookup_join(grouped, non_root_counts, "group_id").select(
        "customer_id", "group_id", (F.zeroifnull("followers") + 1).alias("group_size")
    )
