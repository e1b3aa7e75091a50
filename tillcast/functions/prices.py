"""Column expressions that derive the price shown on the site from a price record."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

PRICE_COLUMNS = ("base_price", "web_price", "start_price")

# Monetary amounts that differ by no more than this are treated as equal.
MONEY_TOLERANCE = 1e-6


def effective_discount() -> Column:
    """Return the percent discount: the item discount if positive, else the virtual discount, else 0."""
    item_discount = col("item_discount")
    return coalesce(
        when(item_discount > 0, item_discount), col("virtual_discount"), lit(0.0)
    )


def web_price() -> Column:
    """Return the special price if set, else the list price, less the applicable discount."""
    special_price = col("special_price")
    list_price = col("price")
    discount = effective_discount()
    special_markdown = col("discount_on_special_price") * special_price * discount / 100
    return when(special_price > 0, special_price - special_markdown).otherwise(
        list_price - list_price * discount / 100
    )


def is_cheaper(price: Column, reference_price: Column) -> Column:
    """Check whether `price` is lower by more than the tolerance; null if either price is null."""
    return reference_price - price > MONEY_TOLERANCE


def is_same_price(left: Column, right: Column) -> Column:
    """Compare two prices for null-safe equality within the rounding tolerance."""
    return coalesce(F.abs(left - right) <= MONEY_TOLERANCE, left.eqNullSafe(right))
