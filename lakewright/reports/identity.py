"""Identity resolution: link the customer accounts that belong to the same person."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    length,
    regexp_replace,
    translate,
    trim,
    when,
)

from lakewright.operators.components import connected_components
from lakewright.operators.skew import with_group_min, with_group_size

MIN_PHONE_DIGITS = 7


def normalize_email(email: Column) -> Column:
    """Trim an email address and lowercase its ASCII letters. Return null if it has no ``@``."""
    normalized = translate(trim(email), ascii_uppercase, ascii_lowercase)
    return when(email.contains("@"), normalized)


def normalize_phone(phone: Column) -> Column:
    """Extract a phone number's digits. Return null for too few digits or an all-zero placeholder."""
    digits = regexp_replace(phone, "[^0-9]", "")
    return when((length(digits) >= MIN_PHONE_DIGITS) & phone.rlike("[1-9]"), digits)


def people(contacts: DataFrame) -> DataFrame:
    """Return each account's ``person_id`` (the person's lowest account id) and ``account_count``.

    Accounts belong to the same person if shared email addresses or phone numbers connect them
    transitively. Each account is linked only to the lowest account id with the same identifier, so
    the edge count stays linear rather than quadratic when millions of accounts share a value.
    """
    identifiers = array(
        normalize_email(col("email_address")), normalize_phone(col("phone_number"))
    )
    account_identifiers = contacts.select(
        "customer_id", explode(identifiers).alias("detail")
    )
    edges = with_group_min(account_identifiers, "detail", "customer_id", "first_holder")
    components = connected_components(edges, "customer_id", "first_holder")
    person_lookup = components.toDF("customer_id", "lowest")
    accounts = contacts.join(person_lookup, "customer_id", "left").select(
        "customer_id", coalesce("lowest", "customer_id").alias("person_id")
    )
    accounts_with_counts = with_group_size(
        accounts, "person_id", "customer_id", "account_count"
    )
    return accounts_with_counts.select("customer_id", "person_id", "account_count")
