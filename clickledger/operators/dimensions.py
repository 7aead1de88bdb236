"""Build the partner and campaign dimensions from the UTM tags on clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.columns import all_not_null
from clickledger.functions.draws import DEFAULT_SEED
from clickledger.operators.enrichment import assign_variant, assign_vertical
from clickledger.operators.lookups import (
    CAMPAIGN_TAGS,
    campaign_keys,
    lookup_partner_id,
    get_partner_keys,
)
from clickledger.operators.ordering import assign_ids, largest_id
from clickledger.workspace import materialize

_TAG_TO_NAME_COLUMNS = {"utm_source": "partner_name", "utm_campaign": "campaign_name"}


def get_first_occurrences(
    clicks: DataFrame, *tags: str, order_by: str = "click_id"
) -> DataFrame:
    """Return each distinct tag combination, including nulls, with its minimum ``order_by`` value."""
    return clicks.groupBy(*tags).agg(F.min(order_by).alias(order_by))


def build_partners(
    clicks: DataFrame, order_by: str = "click_id", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Build one partner per distinct source and assign it a vertical. IDs start at 1, in first-seen order."""
    return _to_partner_rows(
        get_first_occurrences(clicks, "utm_source", order_by=order_by),
        order_by,
        0,
        seed,
    )


def build_campaigns(
    clicks: DataFrame,
    partners: DataFrame,
    order_by: str = "click_id",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build one campaign per distinct source and campaign tag and assign it a variant. IDs are in first-seen order."""
    return _to_campaign_rows(
        get_first_occurrences(clicks, *CAMPAIGN_TAGS, order_by=order_by),
        partners,
        order_by,
        0,
        seed,
    )


def build_dimensions(
    clicks: DataFrame, order_by: str = "click_id", seed: int = DEFAULT_SEED
) -> tuple[DataFrame, DataFrame]:
    """Build the partner and campaign dimensions in a single pass over the clicks."""
    distinct_tags = materialize(
        get_first_occurrences(clicks, *CAMPAIGN_TAGS, order_by=order_by)
    )
    partners = build_partners(distinct_tags, order_by, seed)
    return partners, build_campaigns(distinct_tags, partners, order_by, seed)


def get_new_dimension_rows(
    clicks: DataFrame,
    partners: DataFrame,
    campaigns: DataFrame,
    seed: int = DEFAULT_SEED,
) -> tuple[DataFrame, DataFrame]:
    """Return the partners and campaigns in ``clicks`` that are not yet stored. IDs continue from the stored maximum."""
    distinct_tags = materialize(
        get_first_occurrences(clicks.filter(all_not_null("utm_source")), *CAMPAIGN_TAGS)
    )
    new_sources = get_first_occurrences(distinct_tags, "utm_source").join(
        get_partner_keys(partners), "utm_source", "left_anti"
    )
    new_partners = _to_partner_rows(
        new_sources, "click_id", largest_id(partners, "partner_id"), seed
    )

    new_tags = distinct_tags.filter(all_not_null("utm_campaign")).join(
        campaign_keys(campaigns, partners), [*CAMPAIGN_TAGS], "left_anti"
    )
    all_partners = partners.unionByName(new_partners, allowMissingColumns=True)
    return new_partners, _to_campaign_rows(
        new_tags, all_partners, "click_id", largest_id(campaigns, "campaign_id"), seed
    )


def _to_partner_rows(
    sources: DataFrame, order_by: str, id_offset: int, seed: int
) -> DataFrame:
    with_ids = assign_ids(sources, "partner_id", [order_by, "utm_source"], id_offset)
    return assign_vertical(
        with_ids.withColumnsRenamed(_TAG_TO_NAME_COLUMNS), seed
    ).select("partner_id", "partner_name", "vertical")


def _to_campaign_rows(
    campaign_tags: DataFrame,
    partners: DataFrame,
    order_by: str,
    id_offset: int,
    seed: int,
) -> DataFrame:
    with_ids = assign_ids(
        campaign_tags, "campaign_id", [order_by, *CAMPAIGN_TAGS], id_offset
    )
    with_partner_id = lookup_partner_id(with_ids, partners).withColumnsRenamed(
        _TAG_TO_NAME_COLUMNS
    )
    return assign_variant(with_partner_id, seed).select(
        "campaign_id",
        "partner_id",
        "partner_name",
        "campaign_name",
        "landing_page_variant",
    )
