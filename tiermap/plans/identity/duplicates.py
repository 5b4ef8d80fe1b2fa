"""Detect likely duplicate listings from shared contacts and similar names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiermap.functions.contacts import phone_e164, site_host
from tiermap.functions.text import words
from tiermap.operators.components import with_groups
from tiermap.operators.joins import join_skewed
from tiermap.operators.similarity import find_similar_pairs
from tiermap.sources.scratch import checkpoint

# A contact shared by more providers than this is a booking site or a placeholder, not an identifier.
MAX_PROVIDERS_PER_CONTACT = 25


def with_contact_keys(providers: DataFrame) -> DataFrame:
    """Add `phone_e164` and `site_host`, the normalized phone and website."""
    return providers.withColumns(
        {
            "phone_e164": phone_e164(F.col("phone")),
            "site_host": site_host(F.col("website")),
        }
    )


def normalize_contacts(providers: DataFrame) -> DataFrame:
    """Return each listing's phone and website in raw and normalized form."""
    return with_contact_keys(providers.select("provider_id", "phone", "website"))


def duplicate_groups(
    providers: DataFrame, max_providers_per_contact: int = MAX_PROVIDERS_PER_CONTACT
) -> DataFrame:
    """Group providers into connected components, linked transitively by shared phones or hosts.

    Providers that share a contact are each linked to the smallest id among them, rather than pairwise.
    """
    # A phone starts with a plus sign and a host cannot, so they can share a column without collisions.
    provider_contacts = checkpoint(
        normalize_contacts(providers.filter("provider_id IS NOT NULL"))
        .selectExpr("provider_id", "explode(array(phone_e164, site_host)) AS contact")
        .distinct()
    )
    shared_contacts = (
        provider_contacts.groupBy("contact")
        .agg(F.expr("count(*) AS holders"), F.min("provider_id").alias("first_holder"))
        .filter(f"holders BETWEEN 2 AND {max_providers_per_contact}")
    )
    edges = join_skewed(provider_contacts, shared_contacts, ["contact"]).select(
        "provider_id", "first_holder"
    )
    return with_groups(
        provider_contacts.select("provider_id").distinct(),
        "provider_id",
        edges,
        "group_id",
        "group_size",
    )


def similar_name_pairs(providers: DataFrame, threshold: float = 0.75) -> DataFrame:
    """Find pairs of distinct names with high trigram similarity, ignoring case and punctuation."""
    names = providers.select(
        F.array_join(words(F.col("display_name")), " ").alias("text")
    )
    return find_similar_pairs(names, threshold).toDF("name_a", "name_b", "similarity")
