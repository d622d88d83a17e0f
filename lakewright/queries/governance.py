"""Column masking, group-based access policies and erasure of personal data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakewright.functions import masking
from lakewright.operators.lookups import join_dimension
from lakewright.operators.policies import Policy, mask_for_group, mask_except_for_group
from lakewright.plans import governance
from lakewright.plans.erasure import erase_customers
from lakewright.plans.governance import (
    ADDRESS_RULE,
    ANALYSTS,
    COUNTRY_RULES,
    ENGINEERS,
    STAFF,
)
from lakewright.queries.datasets import dataset, load_datasets
from lakewright.queries.shared_sql import CLEAN_SALES, exact_sum
from lakewright.reports.sales import top_customers_per_reader
from lakewright.retail import clean_sales, deduplicate_payments
from lakewright.session import run_concurrently
from lakewright.tables.governed import publish_mask
from lakewright.tables.lakehouse import Lakehouse
from lakewright.tables.versioned import VersionedTable

# One reader for each combination of groups that the policies distinguish.
READERS = {
    "eng": [ENGINEERS],
    "analyst": [ANALYSTS],
    "dual": [ENGINEERS, ANALYSTS],
    "staff": [STAFF],
    "guest": [],
}
CUSTOMER_DATASETS = ("customer_feed", "contacts", "payments", "order_feed")

CONTACTS_PER_READER_SQL = """
    SELECT *, reader IN ('eng', 'dual') AS is_engineer,
        if(reader IN ('analyst', 'dual'), 'REDACTED', address) AS shown_address,
        if(is_engineer, email_address, 'REDACTED') AS redacted_email,
        if(is_engineer, email_address,
            repeat('*', length(email_address) - 2) || right(email_address, 2)) AS masked_email,
        CASE reader WHEN 'guest' THEN true WHEN 'staff' THEN country = 'USA'
            WHEN 'analyst' THEN country = 'Japan' ELSE country = 'Australia' END AS in_territory
    FROM (SELECT unnest(['eng', 'analyst', 'dual', 'staff', 'guest']) AS reader, * FROM contacts)"""


def mask_email_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the email mask as a SQL function and apply it to every contact."""
    mask = publish_mask(Lakehouse.sandbox(spark), "mask_email", masking.mask_email)
    contacts = dataset(spark, data_dir, "contacts")
    return contacts.selectExpr(
        "customer_id", f"{mask('email_address')} AS masked_email"
    )


MASK_EMAIL_ADDRESSES_SQL = """
    SELECT customer_id, CASE p
        WHEN 0 THEN left(email, 1) || right(email, 1)
        WHEN 1 THEN '@' || email
        ELSE left(email, 1) || repeat('*', p - 2) || substr(email, p - 1) END AS masked_email
    FROM (SELECT customer_id, email_address AS email, instr(email, '@') AS p FROM contacts)"""


def mask_payment_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a shareable payments extract with partially masked card numbers and email addresses."""
    raw_payments, contacts = load_datasets(spark, data_dir, "payments", "contacts")
    payments = deduplicate_payments(raw_payments, "customer_id", "card_number")
    customer_emails = contacts.select("customer_id", "email_address")
    card_number_sql = "CAST(card_number AS string)"
    return join_dimension(
        payments, customer_emails, ["customer_id"], keyed_like=raw_payments
    ).selectExpr(
        "transaction_id",
        f"{masking.keep_first(card_number_sql)} AS card_first_two",
        f"{masking.keep_last(card_number_sql)} AS card_last_two",
        f"{masking.mask_email_local_part('email_address')} AS hidden_email",
    )


MASK_PAYMENT_CARDS_SQL = """
    SELECT transaction_id, left(card, 2) || repeat('*', length(card) - 2) AS card_first_two,
        repeat('*', length(card) - 2) || right(card, 2) AS card_last_two,
        if(p = 0, repeat('*', length(email)), repeat('*', p - 1) || substr(email, p))
            AS hidden_email
    FROM (SELECT DISTINCT transaction_id, customer_id, card_number::varchar AS card FROM payments)
    LEFT JOIN (SELECT customer_id, email_address AS email, instr(email, '@') AS p FROM contacts)
        USING (customer_id)"""


def redact_columns_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contacts per reader, with columns redacted for a group's members or non-members."""
    contacts = dataset(spark, data_dir, "contacts").selectExpr(
        "customer_id",
        "email_address AS email_hidden_from_group",
        "email_address AS email_only_for_group",
        "address",
    )
    rules = [
        mask_for_group(ENGINEERS, "email_hidden_from_group"),
        mask_except_for_group(ENGINEERS, "email_only_for_group"),
        ADDRESS_RULE,
    ]
    return Policy(columns=rules).apply_for_each(contacts, READERS)


REDACT_COLUMNS_BY_GROUP_SQL = f"""
    SELECT reader, customer_id,
        if(is_engineer, 'REDACTED', email_address) AS email_hidden_from_group,
        redacted_email AS email_only_for_group, shown_address AS address
    FROM ({CONTACTS_PER_READER_SQL})"""


def mask_unless_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask email addresses for all readers except engineers."""
    contacts = dataset(spark, data_dir, "contacts").select(
        "customer_id", "first_name", "last_name", "email_address", "address"
    )
    return governance.build_masking_policy(Lakehouse.sandbox(spark)).apply_for_each(
        contacts, READERS
    )


MASK_UNLESS_GROUP_SQL = f"""
    SELECT reader, customer_id, first_name, last_name, masked_email AS email_address,
        shown_address AS address
    FROM ({CONTACTS_PER_READER_SQL})"""


def row_policy_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter contacts by country using the row filter of each reader's first matching group."""
    return Policy(rows=COUNTRY_RULES).apply_for_each(
        dataset(spark, data_dir, "contacts"), READERS
    )


ROW_POLICY_BY_GROUP_SQL = f"""
    SELECT * EXCLUDE (is_engineer, shown_address, redacted_email, masked_email, in_territory)
    FROM ({CONTACTS_PER_READER_SQL}) WHERE in_territory"""


def governed_customer_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three governed views and count visible rows and masked values per reader."""
    lake = Lakehouse.sandbox(spark)
    governance.publish_customers(lake, dataset(spark, data_dir, "contacts"), READERS)
    return governance.build_exposure_report(lake, READERS)


GOVERNED_CUSTOMER_VIEWS_SQL = " UNION ALL ".join(
    f"""SELECT '{view}' AS view_name, reader, count(customer_id) FILTER ({row_filter}) AS visible_rows,
        count(*) FILTER ({email_column} IS DISTINCT FROM email_address) AS altered_emails,
        count(*) FILTER ({address_column} IS DISTINCT FROM address) AS altered_addresses
    FROM (SELECT unnest({list(READERS)}) AS reader)
    LEFT JOIN ({CONTACTS_PER_READER_SQL}) USING (reader) GROUP BY reader"""
    for view, row_filter, email_column, address_column in (
        ("customers", "true", "redacted_email", "shown_address"),
        ("customers_m", "true", "masked_email", "shown_address"),
        ("customers_geo", "in_territory", "email_address", "address"),
    )
)


def governed_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five customers by total sales among those visible to each reader."""
    policy = Policy(
        [mask_except_for_group(ENGINEERS, "email_address", masking.keep_last)],
        COUNTRY_RULES,
    )
    sales = clean_sales(dataset(spark, data_dir, "order_feed"))
    return top_customers_per_reader(
        sales, dataset(spark, data_dir, "contacts"), policy, READERS
    )


GOVERNED_SALES_REPORT_SQL = f"""
    SELECT reader,
        row_number() OVER (
            PARTITION BY reader ORDER BY total_sales DESC, customer_id)::int AS place,
        customer_id, masked_email AS email_address, total_sales
    FROM ({CONTACTS_PER_READER_SQL})
    JOIN (SELECT customer_id, {exact_sum("total_amount")} AS total_sales
        FROM ({CLEAN_SALES}) GROUP BY ALL) USING (customer_id)
    WHERE in_territory AND total_sales IS NOT NULL QUALIFY place <= 5"""


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load four tables of customer data, then erase the deleted customers from all of them."""
    lake = Lakehouse.sandbox(spark)

    def load_table(name: str) -> VersionedTable:
        table = VersionedTable(lake, name)
        table.append(dataset(spark, data_dir, name))
        return table

    change_feed, *other_tables = run_concurrently(spark, load_table, CUSTOMER_DATASETS)
    return erase_customers(change_feed, other_tables)


ERASED_CUSTOMERS_SQL = """
    SELECT customer_id AS erased FROM customer_feed
    WHERE customer_id IS NOT NULL AND sequence_num IS NOT NULL
    QUALIFY operation = 'DELETE' AND row_number() OVER (
        PARTITION BY customer_id ORDER BY sequence_num DESC, record_id DESC) = 1"""
CUSTOMER_ERASURE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS rows_before, count(erased) AS rows_deleted,
        count(*) - count(erased) AS rows_after, count(DISTINCT erased) AS customers_erased
    FROM {name} LEFT JOIN ({ERASED_CUSTOMERS_SQL}) ON customer_id = erased"""
    for name in CUSTOMER_DATASETS
)
