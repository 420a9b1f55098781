"""Sellable stock items with their prices."""

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import to_column_map, is_in, lit, all_not_null

# Statuses of items that are no longer sold, spelled exactly as in the inventory system.
RETIRED_STATUSES = ("OBSOLETE", "Inactive", "DISCONT'D")


def get_item_prices(items: DataFrame, org_code: int) -> DataFrame:
    """Return an organization's sellable items with the first price quoted in their unit of measure.

    ``last_change`` is the latest update to the item or its price list lines, or null if the item
    is not on any price list.
    """
    is_valid_list_line = f"l.product_attribute = 'PRICING_ATTRIBUTE1' AND {all_not_null('l.line_updated', 'l.attribute_updated')}"
    update_dates = f"transform(list_lines, l -> IF({is_valid_list_line}, greatest(l.line_updated, l.attribute_updated), NULL))"
    return (
        items.filter(
            f"org_code = {lit(org_code)} AND NOT {is_in('item_status', RETIRED_STATUSES)}"
        )
        .withColumns(
            to_column_map(
                quote="get(filter(prices, p -> p.uom = uom), 0)",
                list_change=f"array_max({update_dates})",
            )
        )
        .selectExpr(
            "item_id",
            "org_code",
            "item_number",
            "description",
            "item_status",
            "unit_of_issue",
            "uom",
            "quote.sale_price",
            "quote.final_sale_price",
            "nvl2(list_change, greatest(list_change, last_update_date), NULL) AS last_change",
        )
    )
