"""Channel attribution by removal effects in a first-order Markov chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.columns import all_not_null, total
from clickledger.functions.ratios import quotient, ratio_or_zero
from clickledger.models.markov_chain import STATES_PER_TILE, expected_visits
from clickledger.operators.clicks import current_clicks
from clickledger.operators.lookups import lookup_join
from clickledger.operators.ordering import assign_ids, with_lead
from clickledger.workspace import materialize

# The chain's first state. It has no outgoing transitions, so its expected visit count is the conversion probability.
_SALE_STATE = 0


def count_channel_transitions(click_log: DataFrame) -> DataFrame:
    """Count journey transitions from each ``channel`` to a sale, a ``next_channel``, or neither (a drop-off)."""
    clicks = current_clicks(
        click_log, "user_id", "timestamp", "utm_medium", "is_converted"
    )
    clicks = clicks.filter(all_not_null("user_id", "timestamp", "utm_medium"))
    transitions = with_lead(
        clicks,
        ["user_id", "timestamp", "click_id"],
        "next",
        F.struct("user_id", "utm_medium"),
    )
    is_sale = F.coalesce("is_converted", F.lit(False))
    journey_continues = ~is_sale & (F.col("next.user_id") == F.col("user_id"))
    return transitions.groupBy(
        F.col("utm_medium").alias("channel"),
        is_sale.alias("is_sale"),
        F.when(journey_continues, F.col("next.utm_medium")).alias("next_channel"),
    ).agg(F.count("*").alias("steps"))


def channel_attribution(
    click_log: DataFrame, states_per_tile: int = STATES_PER_TILE
) -> DataFrame:
    """Return each channel's removal effect (relative drop in conversion probability) and the orders attributed to it.

    Removing a channel loses exactly the conversions of the journeys that reach it. The chain's expected visits to each
    state equal the observed visits, so the number of those journeys is the channel's clicks divided by the expected
    visits per such journey. The chain therefore only needs to be solved once for all channels.
    """
    transitions = materialize(count_channel_transitions(click_log))
    visit_counts = transitions.groupBy("channel").agg(F.sum("steps").alias("visits"))
    channel_states = assign_ids(
        visit_counts, "state", ["visits", "channel"], after=_SALE_STATE
    )
    indexed = lookup_join(transitions, channel_states, ["channel"]).withColumnRenamed(
        "state", "origin"
    )
    next_states = channel_states.select(F.col("channel").alias("next_channel"), "state")
    indexed = lookup_join(indexed, next_states, ["next_channel"], "left")
    target = (
        F.when(F.col("is_sale"), _SALE_STATE).otherwise(F.col("state")).alias("target")
    )
    transition_probs = indexed.select(
        "origin", target, quotient("steps", "visits").alias("chance")
    ).filter(all_not_null("target"))
    n_channels, n_orders = transitions.agg(
        F.count_distinct("channel"), total(F.when(F.col("is_sale"), F.col("steps")))
    ).first()

    channel_visits = channel_states.join(
        expected_visits(transition_probs, n_channels + 1, states_per_tile), "state"
    )
    lost_orders = F.col("visits") / F.col("own_visits") * F.col("visits_to_first")
    removal_effect = F.least(
        F.greatest(ratio_or_zero(lost_orders, F.lit(n_orders)), F.lit(0.0)), F.lit(1.0)
    )
    channel_effects = materialize(
        channel_visits.select("channel", removal_effect.alias("removal_effect"))
    )
    attribution_share = ratio_or_zero(
        "removal_effect", channel_effects.agg(F.sum("removal_effect")).scalar()
    )
    return channel_effects.withColumn("attributed_orders", attribution_share * n_orders)
