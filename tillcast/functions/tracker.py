"""Parse SKUs and add-to-cart events from the site tracker's free-form fields."""

from pyspark.sql import Column
from pyspark.sql.functions import when

# Tracker action types that add a unit to the cart.
CART_ACTIONS = ("to_cart", "increment")

# Overflowed values saturate to the maximum 64-bit integer, so that value is not a valid SKU.
MAX_SKU = 2**63 - 2

_BLANK_PATTERN = r"\A[ \t\r\n]*+\z"
_INTEGER_PATTERN = r"\A[ \t\r\n]*+[+-]?[0-9]++[ \t\r\n]*+\z"


def is_add_to_cart(action_type: Column) -> Column:
    return action_type.isin(*CART_ACTIONS)


def parse_sku(action_object: Column) -> Column:
    """Parse an ASCII integer string as a SKU, or return null. Never casts through a double."""
    parsed = action_object.try_cast("bigint")
    return when(action_object.rlike(_INTEGER_PATTERN) & (parsed <= MAX_SKU), parsed)


def rejection_reason(action_object: Column) -> Column:
    """Return the reason `parse_sku` rejected the value."""
    return (
        when(action_object.isNull() | action_object.rlike(_BLANK_PATTERN), "missing")
        .when(action_object.rlike(_INTEGER_PATTERN), "out_of_range")
        .otherwise("not_integer")
    )
