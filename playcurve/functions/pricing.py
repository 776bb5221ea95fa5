"""Convert prices to dollars and classify apps by price tier and pricing model."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from playcurve.functions.text import as_column, sql_literal

# Exclusive upper bound of each price tier, in dollars; the top tier is unbounded.
PRICE_TIERS = {"Budget": 10, "Mid-Tier": 30, "Premium": 60}
TOP_TIER = "High-End"
FREE = "Free"
PAID = "Paid"


def cents_to_dollars(cents: Column | str) -> Column:
    """Convert cents to exact ``decimal(10,2)`` dollars. Nulls stay null, even for free apps."""
    return (as_column(cents).cast("decimal(10,0)") / 100).cast("decimal(10,2)")


def price_bucket_sql(
    is_free: str = "is_free",
    dollars: str = "price_usd",
    tiers: Mapping[str, float] = PRICE_TIERS,
    unknown_label: str = TOP_TIER,
) -> str:
    """Build SQL that assigns an app to a price tier.

    Paid apps with a null price get ``unknown_label``, which defaults to the top tier.
    """
    rules = [(is_free, FREE), (f"{dollars} IS NULL", unknown_label)]
    rules += [
        (f"{dollars} < {tiers[tier]}", tier) for tier in sorted(tiers, key=tiers.get)
    ]
    branches = " ".join(
        f"WHEN {condition} THEN {sql_literal(label)}" for condition, label in rules
    )
    return f"CASE {branches} ELSE {sql_literal(TOP_TIER)} END"


def price_bucket(
    is_free: str = "is_free",
    dollars: str = "price_usd",
    tiers: Mapping[str, float] = PRICE_TIERS,
    unknown_label: str = TOP_TIER,
) -> Column:
    """Derive the price tier from the free flag and price columns; see ``price_bucket_sql``."""
    return F.expr(price_bucket_sql(is_free, dollars, tiers, unknown_label))


def pricing_model_sql(is_free: str = "is_free") -> str:
    """Build SQL that labels an app ``Free`` or ``Paid``; a null flag is treated as paid."""
    return f"if({is_free}, {sql_literal(FREE)}, {sql_literal(PAID)})"


def pricing_model(is_free: str = "is_free") -> Column:
    """Return ``Free`` or ``Paid`` based on the ``is_free`` column."""
    return F.expr(pricing_model_sql(is_free))
