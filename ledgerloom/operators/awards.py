"""Match procurement awards to purchase orders and find pending vendor changes."""

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import to_column_map, is_in, to_aliased_columns
from ledgerloom.operators.master_data import MasterData
from ledgerloom.operators.scale import null_safe_join

# Prefixes that distinguish the old and new formats of award and order numbers.
OLD_PREFIX, NEW_PREFIX = "HHSN", "75"

# A call is an order placed under another award. Maps (award prefix, order prefix) to the character
# ranges that form its purchase-order number. Ranges are 1-based and inclusive; None means end of string.
CALL_FORMATS = {
    (OLD_PREFIX, OLD_PREFIX): {
        "docnum": [(5, 11), (13, None)],
        "ordernum": [(5, None)],
    },
    (NEW_PREFIX, NEW_PREFIX): {"docnum": [(4, 9), (12, None)], "ordernum": [(4, None)]},
    (OLD_PREFIX, NEW_PREFIX): {
        "docnum": [(5, 7), (10, 11), (14, None)],
        "ordernum": [(4, None)],
    },
}

# Award types: calls, all types identified by order number, and types whose number is used unchanged.
CALL_TYPE = "225"
ORDER_TYPES = ("222", "225")
VERBATIM_TYPES = ("221", "223", "226", "227", "245", "248")

# Award system codes for the document type, statuses and vendor change reasons.
AWARD_DOCUMENT = "500"
IN_PROGRESS, RELEASED = "1", "5"
VENDOR_CHANGE_REASONS = ("J", "V")

_IS_STANDALONE_AWARD = f"doctype = '{AWARD_DOCUMENT}' AND coalesce(parent_key, 0) < 1 AND vendor_code IS NOT NULL"
# The vendor site is stored under address type 123 for award type 224, and under 114 otherwise.
_SITE_ADDRESS_CODES = "filter(addresses, a -> a.addrtype = IF(awardtype = '224', '123', '114')).addresscode"
_ROLES = ("officer", "buyer", "owner")


def _call_number() -> str:
    """Return a SQL expression for a call's purchase-order number, which is null for unknown formats."""

    def build_substring(column: str, start: int, end: int | None) -> str:
        return (
            f"substr(trim({column}), {start})"
            if end is None
            else f"substr(left(trim({column}), {end}), {start})"
        )

    branches = [
        f"WHEN startswith(docnum, '{award_prefix}') AND startswith(ordernum, '{order_prefix}') THEN "
        + " || ".join(
            build_substring(column, *span)
            for column, spans in spans_by_column.items()
            for span in spans
        )
        for (award_prefix, order_prefix), spans_by_column in CALL_FORMATS.items()
    ]
    return f"CASE {' '.join(branches)} END"


def _order_key() -> str:
    """Return a SQL expression for an award version's purchase-order number, used as the join key."""
    number = f"IF({is_in('awardtype', ORDER_TYPES)} AND parent_key IS NULL, ordernum, docnum)"
    should_strip_prefix = f"startswith({number}, '{OLD_PREFIX}') AND NOT {is_in('awardtype', VERBATIM_TYPES)}"
    normalized_number = (
        f"substr(trim({number}), IF({should_strip_prefix}, {len(OLD_PREFIX) + 1}, 1))"
    )
    return f"nullif(IF(awardtype = '{CALL_TYPE}' AND parent_key IS NOT NULL, {_call_number()}, {normalized_number}), '')"


def match_awards_to_orders(versions: DataFrame, orders: DataFrame) -> DataFrame:
    """Left join award versions to orders, adding ``po_key`` and ``po_header_id`` with one row per match.

    The join key can be skewed on either side, and Spark splits skewed partitions on both sides only
    for inner joins. Unmatched versions are therefore found with a separate anti join.
    """
    keyed_versions = versions.withColumns(to_column_map(po_key=_order_key()))
    order_keys = orders.selectExpr("po_number AS po_key", "po_header_id")
    unmatched_versions = null_safe_join(
        keyed_versions, order_keys.select("po_key").distinct(), ["po_key"], "left_anti"
    )
    return keyed_versions.join(order_keys, "po_key").unionByName(
        unmatched_versions, allowMissingColumns=True
    )


def _latest(versions: DataFrame, *key_columns: str) -> DataFrame:
    """Return the latest version per key, aggregating to avoid sorting a long history in a single task."""
    return (
        versions.groupBy(*key_columns)
        .agg(*to_aliased_columns(version="max_by(struct(*), verkey)"))
        .select("version.*")
    )


def _with_role_contacts(awards: DataFrame, master: MasterData) -> DataFrame:
    """Add a contact struct per role, preferring the local directory's name over the award system's."""
    directory = master.first_lookup(
        "LOCAL_USER",
        "lookup_code",
        name="meaning",
        email="attribute1",
        employee="attribute2",
    )
    contacts = master.attach(
        master.lookups("AWARD_USER"), directory, "lookup_code"
    ).selectExpr(
        "lookup_id",
        "struct(coalesce(name, meaning) AS name, email, employee, contains(attribute1, 'A') AS is_active)",
    )
    for role in _ROLES:
        awards = master.attach(
            awards, contacts.toDF(f"{role}_key", role), f"{role}_key"
        )
    return awards


def list_vendor_changes(
    versions: DataFrame, orders: DataFrame, master: MasterData
) -> DataFrame:
    """Return awards with an in-progress vendor change, joined to their latest released versions."""
    pending_changes = _latest(versions, "dockey").filter(
        f"award_status = '{IN_PROGRESS}' AND {is_in('reason', VENDOR_CHANGE_REASONS)} AND {_IS_STANDALONE_AWARD}"
    )
    released_versions = (
        _latest(
            versions.filter(f"award_status = '{RELEASED}' AND docnum IS NOT NULL"),
            "dockey",
            "docnum",
            "ordernum",
        )
        .filter(_IS_STANDALONE_AWARD)
        .selectExpr(
            "dockey",
            "vendor_code AS from_vendor",
            f"explode({_SITE_ADDRESS_CODES}) AS from_site",
        )
    )
    type_names = master.first_lookup(
        "AWARD_TYPE", "awardtype", type_name="meaning"
    ).filter("type_name IS NOT NULL")
    changes_with_contacts = _with_role_contacts(
        master.attach(pending_changes, type_names, "awardtype", "inner"), master
    )
    eligible_changes = changes_with_contacts.filter(
        "officer.is_active OR buyer.is_active"
    ).selectExpr("* EXCEPT (addresses)", f"explode({_SITE_ADDRESS_CODES}) AS to_site")
    return null_safe_join(
        match_awards_to_orders(eligible_changes, orders), released_versions, ["dockey"]
    ).selectExpr(
        "dockey",
        "verkey",
        "docnum",
        "ordernum",
        "versionnum",
        "site_code",
        "reason",
        "awardtype",
        f"IF({is_in('awardtype', ORDER_TYPES)}, 'External ', '') || type_name AS award_type_name",
        "po_header_id",
        "nvl2(po_header_id, po_key, NULL) AS po_number",
        "vendor_code AS to_vendor",
        "to_site",
        "from_vendor",
        "from_site",
        *(
            f"{role}.{field} AS {role}_{field}"
            for role in _ROLES
            for field in ("name", "email", "employee")
        ),
    )
