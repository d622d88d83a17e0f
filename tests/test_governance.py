from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from lakewright import Table
from lakewright.functions import masking
from lakewright.operators.policies import (
    Policy,
    RowRule,
    mask_for_group,
    mask_except_for_group,
)
from lakewright.plans import governance
from lakewright.plans.erasure import erase_customers
from lakewright.retail import CUSTOMER_CHANGE_SCHEMA
from lakewright.tables import governed
from lakewright.tables.versioned import VersionedTable
from tests.expected import assert_rows
from tests.failures import stopped_at

# Synthetic contact records.
CONTACTS = [
    (1, "ann@x.test", "1 High St", "Australia"),
    (2, None, None, "Japan"),
    (3, "cy@x.test", "", None),
]


@pytest.fixture
def contacts(frame):
    return frame(
        CONTACTS,
        "customer_id int, email_address string, address string, country string",
    )


@pytest.mark.parametrize(
    ("groups", "visible"),
    [
        (["dataeng"], [1]),
        (["da"], [2]),
        (["da", "dataeng"], [1]),
        (["other"], [1, 2, 3]),
    ],
)
def test_only_the_first_matching_row_rule_applies(contacts, groups, visible):
    filtered_df = Policy(rows=governance.COUNTRY_RULES).apply(contacts, groups)
    assert_rows(filtered_df.select("customer_id"), zip(visible))


def test_row_policy_supports_default_deny(contacts):
    policy = Policy(rows=[RowRule("o'clock", "customer_id > 2")], default_rows="false")
    assert policy.apply(contacts, []).isEmpty()
    assert policy.apply(contacts, ["o'clock"]).count() == 1


def test_column_rules_redact_nulls(contacts):
    policy = Policy(
        [mask_for_group("a", "address"), mask_except_for_group("b", "customer_id")]
    )
    masked_df = policy.apply(contacts, ["a"]).select("customer_id", "address")
    assert_rows(masked_df, [("REDACTED", "REDACTED")] * 3)


def test_rejects_rule_for_missing_column(contacts):
    with pytest.raises(ValueError, match="do not exist"):
        Policy([mask_for_group("a", "adress")]).apply(contacts, [])


def test_registering_a_mask_again_replaces_it(spark, lake):
    query = f"SELECT {lake.resolve('mask')}('secret')"
    governed.publish_mask(lake, "mask", masking.keep_last)
    assert_rows(spark.sql(query), [("****et",)])
    governed.publish_mask(lake, "mask", masking.keep_first)
    assert_rows(spark.sql(query), [("se****",)])


def test_published_views_respect_current_user_group_membership(spark, lake, contacts):
    user = spark.sql("SELECT current_user()").collect()[0][0]
    governance.publish_customers(lake, contacts, {user: ["da"]})
    assert_rows(
        lake.read("gold.customers_m").select("email_address", "address"),
        [("********st", "REDACTED"), (None, "REDACTED"), ("*******st", "REDACTED")],
    )
    assert_rows(lake.read("gold.customers_geo"), CONTACTS[1:2])
    assert_rows(lake.read(governance.CUSTOMER_TABLE), CONTACTS)

    governed.publish_memberships(lake, {user: ["dataeng"], "clerk": ["account users"]})
    assert_rows(lake.read("gold.customers_m"), CONTACTS)
    assert_rows(
        governance.build_exposure_report(lake, ["clerk"]).drop("reader"),
        [("customers", 3, 3, 0), ("customers_m", 3, 2, 0), ("customers_geo", 0, 0, 0)],
    )


@pytest.mark.parametrize("kind", [Table, VersionedTable])
@pytest.mark.parametrize("tables_done", [0, 1])
def test_rerun_completes_interrupted_erasure(lake, frame, kind, tables_done):
    events = [(1, "DELETE", 2), (1, "UPDATE", 1), (2, "DELETE", 1), (2, "INSERT", 2)]
    changes = [
        (n, key, *[None] * 5, op, seq) for n, (key, op, seq) in enumerate(events)
    ]
    feed = kind(lake, "feed")
    orders = kind(lake, "orders")
    feed.append(frame(changes, CUSTOMER_CHANGE_SCHEMA))
    orders.append(
        frame([(7, 1), (8, 2), (9, None)], "order_id int, customer_id bigint")
    )

    # Stale file cleanup runs twice for an unversioned table: after the rewrite and during purge.
    failure_point, calls = (
        ((Table, "_drop_companions"), 2) if kind is Table else ((kind, "purge"), 1)
    )
    with stopped_at(*failure_point, after_calls=calls * tables_done):
        erase_customers(feed, [orders])
    report_df = erase_customers(feed, [orders])

    assert_rows(
        report_df.select("table_name", "rows_after"), [("feed", 2), ("orders", 2)]
    )
    assert_rows(orders.read(), [(8, 2), (9, None)])
    for path in Path(urlparse(lake.root).path).rglob("*.parquet"):
        assert 1 not in pq.read_table(path).to_pydict().get("customer_id", [])
