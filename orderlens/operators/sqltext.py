"""Shared SQL fragments for the check statements (DuckDB dialect).

The check statements restate each result directly over the stored
tables so that a second engine can check the Spark jobs.
"""

TITLE_DECORATION = r"[\[(*][^\])*]*[\])*]?|[\])]"

CUSTOMER_ELIGIBLE_CTE = """
eligible AS (
  SELECT *, customer.id AS customer_id FROM shop_orders
  WHERE customer IS NOT NULL AND customer.id IS NOT NULL AND id IS NOT NULL AND created_at IS NOT NULL
    AND line_items IS NOT NULL AND total_price IS NOT NULL AND shipping_address IS NOT NULL)
"""

LINE_ITEMS_CTE = """
items AS (
  SELECT shop, id, CAST(i - 1 AS INTEGER) AS pos, line_items[i].title AS title, line_items[i].name AS name,
         line_items[i].quantity AS quantity, processed_at
  FROM (SELECT *, unnest(range(1, len(line_items) + 1)) AS i FROM shop_orders WHERE len(line_items) > 0))
"""


def normalized(expr: str) -> str:
    """SQL for a cleaned product name from a raw title expression."""
    stripped = f"regexp_replace({expr}, '{TITLE_DECORATION}', '', 'g')"
    collapsed = f"trim(regexp_replace({stripped}, ' {{2,}}', ' ', 'g'))"
    return (f"array_to_string(list_transform(string_split({collapsed}, ' '), "
            f"lambda w: upper(left(w, 1)) || lower(substr(w, 2))), ' ')")


def elapsed_days(start: str, end: str) -> str:
    """Whole 24-hour periods from ``start`` to ``end``."""
    return f"CAST(floor((epoch_us({end}) - epoch_us({start})) / 86400000000.0) AS BIGINT)"
