"""Joint price optimisation for substitute SKUs that share a navigation category.

When a price increase reduces a SKU's sales, a share of the lost demand is diverted to other listed
SKUs. It is split evenly across the SKU's categories, then across the peers in each category in
proportion to their baseline demand. Diverted demand has the same price sensitivity as the peer's
own demand. Because recaptured sales still earn a margin, an increase can be profitable for the
category even when it is not for the SKU alone.

The gain depends on peer prices, so the solver uses best-response iteration: each pass reprices all
SKUs against their peers' previous prices, until no SKU can improve total profit. Simultaneous
updates can overshoot; such a pass is rolled back and retried with the update fraction halved.

Peer sums are computed as the category total minus the SKU's own value, which avoids a self-join.
"""

import logging
from datetime import date
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    first,
    lit,
    max_by,
    rint,
    row_number,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillcast.features.categories import get_category_listings
from tillcast.functions.prices import MONEY_TOLERANCE
from tillcast.models.training import ModelSpec
from tillcast.operators.skew import salted_join, hash_repartition
from tillcast.pricing.elastic import build_elastic_curves
from tillcast.snapshots import DEFAULT_RUN_DAY
from tillcast.sources.tables import Source, open_sources
from tillcast.storage.workspace import as_table

log = logging.getLogger(__name__)

# Peers whose combined baseline demand is at or below this receive no diverted demand.
_DEMAND_EPSILON = 1e-6

# Prices have converged once the sum of single-SKU gains is at most this fraction of total profit.
_GAIN_TOLERANCE = 1e-5

_OFFER_COLUMNS = (
    "step",
    "base_price",
    "web_price",
    "expected_sales",
    "margin",
    "diverted",
)


class PriceConvergenceError(RuntimeError):
    """Raised when prices do not converge within the maximum number of passes."""


def joint_category_pricing(
    spark: SparkSession,
    source: Source,
    *,
    model: ModelSpec = None,
    run_day: date = DEFAULT_RUN_DAY,
    diversion: float = 0.3,
    max_passes: int = 100,
) -> DataFrame:
    """Jointly reprice listed SKUs that share navigation categories, allowing for diverted demand.

    The model predicts a SKU's baseline demand, and its product type's elasticity gives the price
    response. `diversion` is the share of a SKU's lost units that is diverted to its peers.

    For each SKU with a web price and cost, returns the selected `step`, its own expected sales, the
    sales gained from peers, and the `profit` on both. `solo_step` and `solo_profit` give the result
    of pricing each SKU independently. Raises `PriceConvergenceError` if prices have not converged
    after `max_passes`.
    """
    sources = open_sources(spark, source)
    curves = build_elastic_curves(sources, model, run_day).selectExpr(
        "sku", "step", "base_price", "web_price", "predicted_sales AS expected_sales"
    )
    return optimise_joint_prices(
        curves, get_category_listings(sources), diversion, max_passes
    )


def optimise_joint_prices(
    curves: DataFrame, listings: DataFrame, diversion: float, max_passes: int
) -> DataFrame:
    """Optimise prices by best-response iteration, starting from each SKU's independent optimum.

    `curves` must contain `sku`, `step`, `base_price`, `web_price` and `expected_sales`.
    """
    if not 0 <= diversion <= 1:
        raise ValueError(f"the diversion must be from 0 to 1, got {diversion}")
    baseline_demand = first("expected_sales").over(
        Window.partitionBy("sku").orderBy("step")
    )
    curves = as_table(
        hash_repartition(curves, "sku").withColumns(
            {
                "margin": col("web_price") - col("base_price"),
                "diverted": diversion * (baseline_demand - col("expected_sales")),
            }
        )
    )
    members = as_table(_category_memberships(curves, listings))

    no_peer_effects = {"uplift": lit(0.0), "peer_margin": lit(0.0)}
    initial_df = current_df = _compute_outcomes(
        _select_best_offers(curves.withColumns(no_peer_effects)), members
    )
    total_profit = _total_profit(current_df)
    update_fraction = 1.0
    for pass_num in count(1):
        responses = as_table(_best_responses(curves, current_df))
        gain, max_gain_sku = responses.agg(
            zeroifnull(F.sum("gain")), max_by("sku", "gain")
        ).first()
        if gain <= _GAIN_TOLERANCE * abs(total_profit):
            break
        if pass_num > max_passes:
            raise PriceConvergenceError(
                f"after {max_passes} passes, moves worth {gain:.2f} remain"
            )
        # A single-SKU update always raises total profit, so halving the fraction eventually succeeds.
        sample_score = xxhash64("sku", lit(pass_num)) / 2.0**64 + 0.5
        should_update = (sample_score <= update_fraction) | (col("sku") == max_gain_sku)
        offer = when(should_update, col("best")).otherwise(col("held")).alias("offer")
        candidate_df = _compute_outcomes(
            responses.select("sku", offer).select("sku", "offer.*"), members
        )
        candidate_profit = _total_profit(candidate_df)
        log.info(
            "pass %d would take the total profit from %.2f to %.2f",
            pass_num,
            total_profit,
            candidate_profit,
        )
        if candidate_profit > total_profit:
            current_df = candidate_df
            total_profit = candidate_profit
        else:
            update_fraction /= 2

    independent_df = initial_df.selectExpr(
        "sku", "step AS solo_step", "profit AS solo_profit"
    )
    outcome_columns = (
        "base_price",
        "web_price",
        "expected_sales",
        "gained_sales",
        "profit",
    )
    return current_df.select("sku", "step", *outcome_columns).join(
        independent_df, "sku"
    )


def _category_memberships(curves: DataFrame, listings: DataFrame) -> DataFrame:
    """Return one row per SKU and category, with its diversion weight `flow`.

    `flow` is the share of the SKU's diverted demand that a peer in this category receives per unit
    of the peer's baseline demand (`appeal`).
    """
    baseline_df = curves.filter(col("step") == 0).selectExpr(
        "sku", "expected_sales AS appeal"
    )
    members = as_table(
        _with_peer_sums(listings.join(baseline_df, "sku"), peer_appeal=col("appeal"))
    )
    has_peers = col("peer_appeal") > _DEMAND_EPSILON
    category_counts = members.groupBy("sku").agg(
        count_if(has_peers).alias("outlets"), F.count("*").alias("listings")
    )
    diversion_weight = when(
        has_peers, 1 / (col("outlets") * col("peer_appeal"))
    ).otherwise(0.0)
    joined_df = salted_join(members, category_counts, ["sku"], size="listings")
    return joined_df.select("sku", "nav_category_id", diversion_weight.alias("flow"))


def _gained_sales() -> Column:
    return col("expected_sales") * col("uplift")


def _profit() -> Column:
    return (col("expected_sales") + _gained_sales()) * col("margin")


def _profit_contribution() -> Column:
    """Return a SKU's contribution to total profit at a given step, holding peer prices fixed.

    Peer prices enter through `uplift`, the units gained per unit of the SKU's own sales, and
    `peer_margin`, the margin peers earn per unit of demand diverted to them.
    """
    contribution = _profit() + col("diverted") * col("peer_margin")
    return rint(contribution / MONEY_TOLERANCE) * MONEY_TOLERANCE


def _select_best_offers(offers: DataFrame) -> DataFrame:
    row_num = row_number().over(
        Window.partitionBy("sku").orderBy(_profit_contribution().desc(), "step")
    )
    return offers.withColumn("place", row_num).filter(col("place") == 1).drop("place")


def _best_responses(curves: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return each SKU's `best` offer and its `gain` over the current (`held`) offer.

    Both offers are returned as full structs, so each pass scans the curves only once.
    """
    offer = struct(*_OFFER_COLUMNS)
    best_offers = _select_best_offers(
        curves.join(current_df.select("sku", "uplift", "peer_margin"), "sku")
    )
    current_offers = current_df.select(
        "sku", offer.alias("held"), _profit_contribution().alias("held_worth")
    )
    gain = (_profit_contribution() - col("held_worth")).alias("gain")
    return best_offers.join(current_offers, "sku").select(
        "sku", offer.alias("best"), "held", gain
    )


def _compute_outcomes(offers: DataFrame, members: DataFrame) -> DataFrame:
    """Compute sales and profit, including peer effects, given one selected offer per SKU."""
    offers = as_table(offers.drop("uplift", "peer_margin"))
    peer_sums = _with_peer_sums(
        members.join(offers, "sku"),
        inflow=col("diverted") * col("flow"),
        earnings=col("expected_sales") * col("margin"),
    )
    peer_effects = peer_sums.groupBy("sku").agg(
        F.sum("inflow").alias("uplift"),
        F.sum(col("flow") * col("earnings")).alias("peer_margin"),
    )
    outcomes = offers.join(peer_effects, "sku", "left").fillna(
        0.0, ["uplift", "peer_margin"]
    )
    return as_table(
        outcomes.withColumns({"gained_sales": _gained_sales(), "profit": _profit()})
    )


def _with_peer_sums(members: DataFrame, **exprs: Column) -> DataFrame:
    """Add each expression's sum over the other SKUs in the row's category."""
    category_totals = members.groupBy("nav_category_id").agg(
        F.count("*").alias("members"),
        *(F.sum(expr).alias(name) for name, expr in exprs.items()),
    )
    joined_df = salted_join(
        members, category_totals, ["nav_category_id"], size="members"
    )
    return joined_df.withColumns(
        {name: col(name) - expr for name, expr in exprs.items()}
    )


def _total_profit(outcomes: DataFrame) -> float:
    return outcomes.agg(zeroifnull(F.sum("profit"))).first()[0]
