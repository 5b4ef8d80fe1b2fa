"""Entity resolution: merge the listings of one business into a master record, keeping branches separate.

Two listings match if they share a *blocking key*, have similar names, have no conflicting location
data, and reach the minimum match score. A blocking key is an id, phone, place or address, or a
website combined with a town. Block size affects only how candidate pairs are generated, never
whether they match. Three cases need special handling:

* The places service sometimes matches the wrong business, so a shared place or address is not
  sufficient without a name match.
* The branches of a chain share a name and website, and searching for them returns the same place. A name
  is treated as a chain if it occurs with several phones, addresses or towns. Chain listings match only on
  an id, or on a phone that is not a switchboard number shared by several addresses or towns.
* A listing without a location may match two branches. It is linked only to its best match, so
  that it cannot merge them transitively.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiermap.functions.geo import METERS_PER_MILE, geo_distance_m
from tiermap.functions.text import empty_as_null, strip_whitespace, trigrams, words
from tiermap.operators.components import with_groups
from tiermap.operators.joins import join_skewed
from tiermap.operators.ranking import first_per_key
from tiermap.plans.directory.locations import filter_located
from tiermap.plans.identity.duplicates import with_contact_keys
from tiermap.sources.scratch import checkpoint

# Words ignored in name comparisons because listings of the same business use them inconsistently.
NAME_STOP_WORDS = ("the", "co", "corp", "inc", "llc", "llp", "ltd", "pa", "pc", "pllc")

# Listings equal in all these columns are exact duplicates, so only one representative is compared.
_EXACT_MATCH_COLUMNS = (
    "name",
    "phone_e164",
    "places_id",
    "address",
    "site_host",
    "town",
    "point",
)

# Blocking keys for candidate generation. All except the id are emitted only for representatives.
_BLOCKING_KEYS = {
    "id": "id_key",
    "phone": "if(speaks AND NOT (is_chain AND is_switchboard), phone_e164, NULL)",
    "place": "if(speaks AND NOT is_chain, places_id, NULL)",
    "address": "if(speaks AND NOT is_chain, address, NULL)",
    "site": "if(speaks AND NOT is_chain, site_host || ' ' || town, NULL)",
}

# The weight each matching attribute adds to a pair's score, and the minimum score for a match.
MATCH_WEIGHTS = {
    "id_key": 4,
    "phone_e164": 2,
    "places_id": 2,
    "address": 2,
    "site_host": 1,
    "town": 1,
}
MIN_MATCH_SCORE = 2

MIN_NAME_OVERLAP = 0.75
MAX_MATCH_DISTANCE_MI = 0.25
MIN_CHAIN_SIZE = 4

_MASTER_FIELDS = (
    "display_name",
    "category",
    "phone_e164",
    "site_host",
    "city",
    "places_id",
    "point",
)


def _normalize_listings(providers: DataFrame) -> DataFrame:
    """Keep the most complete listing for each id and normalize its attributes for matching."""
    trimmed_columns = {
        name: empty_as_null(strip_whitespace(F.col(name)))
        for name in ("display_name", "category", "city")
    }
    non_null_count = " + ".join(
        f"int({name} IS NOT NULL)"
        for name in (*trimmed_columns, "phone_e164", "site_host")
    )
    cleaned = with_contact_keys(
        providers.filter("provider_id IS NOT NULL")
    ).withColumns(trimmed_columns)
    order = [F.desc("completeness"), *trimmed_columns, "phone_e164", "site_host"]
    return first_per_key(
        cleaned.withColumn("completeness", F.expr(non_null_count)),
        ["provider_id"],
        order,
    ).withColumns(
        {
            "id_key": empty_as_null(F.lower(strip_whitespace(F.col("provider_id")))),
            "name": F.array_join(
                F.array_except(
                    words(F.col("display_name")), F.lit(list(NAME_STOP_WORDS))
                ),
                " ",
            ),
            "town": F.array_join(words(F.col("city")), " "),
        }
    )


def _most_frequent_places(history: DataFrame) -> DataFrame:
    """Return each provider's most frequently matched place, so that an occasional wrong match is ignored."""
    match_counts = (
        history.filter("places_id != ''").groupBy("provider_id", "places_id").count()
    )
    return first_per_key(
        match_counts, ["provider_id"], [F.desc("count"), "places_id"]
    ).drop("count")


def _latest_addresses(locations: DataFrame) -> DataFrame:
    """Return each provider's latest valid coordinates, with an address key built from street and postal code."""
    order = [
        F.desc("run_date"),
        "lat",
        "lon",
        F.asc_nulls_last("street"),
        F.asc_nulls_last("postal_code"),
    ]
    street = empty_as_null(F.array_join(words(F.col("street")), " "))
    return first_per_key(filter_located(locations), ["provider_id"], order).select(
        "provider_id",
        F.struct("lat", "lon").alias("point"),
        F.concat(street, F.expr("' ' || left(postal_code, 5)")).alias("address"),
    )


def _build_profiles(
    providers: DataFrame, history: DataFrame, locations: DataFrame
) -> DataFrame:
    """Join listing, place and address attributes into one profile per provider id."""
    return checkpoint(
        _normalize_listings(providers)
        .join(_most_frequent_places(history), "provider_id", "left")
        .join(_latest_addresses(locations), "provider_id", "left")
        .select(
            "provider_id",
            "completeness",
            "name",
            *dict.fromkeys((*MATCH_WEIGHTS, *_MASTER_FIELDS)),
        )
    )


def _filter_shared_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the rows whose keys occur more than once, adding the row count per key as `holders`."""
    counts = df.groupBy(*keys).agg(F.expr("count(*) AS holders")).filter("holders > 1")
    return checkpoint(join_skewed(df, counts, keys))


def _with_group_attributes(profiles: DataFrame) -> DataFrame:
    """Add `is_chain`, `is_switchboard` and `representative`, the smallest id in each group of exact duplicates."""

    def has_many_distinct(*columns: str) -> Column:
        return F.greatest(*map(F.count_distinct, columns)) >= MIN_CHAIN_SIZE

    keyed = profiles.withColumn("sameness", F.struct(*_EXACT_MATCH_COLUMNS))
    aggregates_by_key = {
        "name": has_many_distinct("phone_e164", "address", "town").alias("is_chain"),
        "phone_e164": has_many_distinct("address", "town").alias("is_switchboard"),
        "sameness": F.min("provider_id").alias("representative"),
    }
    enriched = keyed
    for key, aggregate in aggregates_by_key.items():
        enriched = join_skewed(
            enriched, keyed.groupBy(key).agg(aggregate), [key], "left"
        )
    return checkpoint(enriched.drop("sameness"))


def _prefix_filter_pairs(blocking_keys: DataFrame) -> DataFrame:
    """Generate candidate pairs per block, including all with enough name overlap, without enumerating every pair.

    At most a quarter of the shorter name's trigrams can be missing from the other name, so it is enough to probe
    just over a quarter of them, rarest first (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006).
    """
    tokenized = blocking_keys.select(
        "provider_id", "mark", trigrams("name").alias("grams")
    )
    grams = tokenized.selectExpr(
        "provider_id", "mark", "size(grams) AS size", "explode(grams) AS gram"
    )
    shared_grams = _filter_shared_keys(grams, ["mark", "gram"])
    frequency_rank = F.row_number().over(
        Window.partitionBy("provider_id", "mark").orderBy(F.desc("holders"), "gram")
    )
    prefix_grams = shared_grams.withColumn("rank", frequency_rank).filter(
        f"rank >= {MIN_NAME_OVERLAP} * size"
    )
    probes = prefix_grams.selectExpr(
        "mark", "gram", "provider_id AS probe", "size AS probe_size"
    )
    return (
        join_skewed(probes, shared_grams, ["mark", "gram"])
        .filter("struct(probe_size, probe) < struct(size, provider_id)")
        .selectExpr(
            "least(probe, provider_id) AS id_a", "greatest(probe, provider_id) AS id_b"
        )
    )


def candidate_pairs(
    blocking_keys: DataFrame, block_size_threshold: int = 25
) -> DataFrame:
    """Return pairs (`id_a`, `id_b`) sharing a blocking key (`mark`), including all with enough `name` overlap to match.

    Blocks of up to `block_size_threshold` listings are paired exhaustively. Larger blocks use prefix filtering on names.
    """
    shared_keys = _filter_shared_keys(blocking_keys, ["mark"])
    small_block_pairs = (
        shared_keys.filter(F.col("holders") <= block_size_threshold)
        .groupBy("mark")
        .agg(F.expr("sort_array(collect_list(provider_id)) AS ids"))
        .selectExpr("ids", "posexplode(ids) AS (position, id_b)")
        .selectExpr("explode(slice(ids, 1, position)) AS id_a", "id_b")
    )
    return small_block_pairs.union(
        _prefix_filter_pairs(
            shared_keys.filter(F.col("holders") > block_size_threshold)
        )
    ).distinct()


def _find_matching_pairs(profiles: DataFrame) -> DataFrame:
    """Score the candidate pairs and return the id pairs that match as the same business."""
    enriched = _with_group_attributes(profiles).withColumn(
        "speaks", F.expr("provider_id = representative")
    )
    key_exprs = ", ".join(
        f"'{label} ' || {value}" for label, value in _BLOCKING_KEYS.items()
    )
    blocking_keys = enriched.selectExpr(
        "provider_id", "name", f"explode(array_compact(array({key_exprs}))) AS mark"
    )
    pairs = candidate_pairs(blocking_keys).union(
        enriched.filter("NOT speaks").select("representative", "provider_id")
    )
    attributes = F.struct(
        "name", "is_chain", "is_switchboard", "representative", "point", *MATCH_WEIGHTS
    )
    for side in "ab":
        pairs = join_skewed(
            pairs,
            enriched.select("provider_id", attributes).toDF(f"id_{side}", side),
            [f"id_{side}"],
        )

    grams_a = trigrams("a.name")
    grams_b = trigrams("b.name")
    # Use the overlap coefficient (relative to the shorter name) so an added floor number or slogan is not penalized.
    overlap = F.try_divide(
        F.size(F.array_intersect(grams_a, grams_b)),
        F.least(F.size(grams_a), F.size(grams_b)),
    )
    match_score = " + ".join(
        f"if(a.{column} = b.{column}, {weight}, 0)"
        for column, weight in MATCH_WEIGHTS.items()
    )
    distance_m = geo_distance_m(F.col("a.point"), F.col("b.point"))
    matches = pairs.withColumns(
        {"overlap": overlap, "evidence": F.expr(match_score), "apart_m": distance_m}
    ).filter(
        f"""overlap >= {MIN_NAME_OVERLAP} AND evidence >= {MIN_MATCH_SCORE}
        AND (apart_m > {MAX_MATCH_DISTANCE_MI * METERS_PER_MILE} OR a.town != b.town) IS NOT TRUE
        AND (NOT (a.is_chain OR b.is_chain) OR a.id_key = b.id_key
            OR a.phone_e164 = b.phone_e164 AND NOT a.is_switchboard)"""
    )
    # Keep only the best edge per endpoint without coordinates. Keep all edges between located listings or exact duplicates.
    dedup_key = """CASE
        WHEN a.representative = b.representative OR a.point IS NOT NULL AND b.point IS NOT NULL THEN array(id_a, id_b)
        ELSE array(if(b.point IS NULL, id_b, id_a))
    END"""
    order = [F.desc("evidence"), F.desc("overlap"), "id_a", "id_b"]
    return first_per_key(
        matches.withColumn("owner", F.expr(dedup_key)), ["owner"], order
    ).select("id_a", "id_b")


def resolve_identities(
    providers: DataFrame, history: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return one row per provider id, with the master id, listing count and master record of its business.

    `master_id` is the smallest id of the business. Each field of the master record comes from the most
    complete listing where it is not null. Filter on `is_master` to get the deduplicated directory.
    """
    profiles = _build_profiles(providers, history, locations)
    members = with_groups(
        profiles,
        "provider_id",
        _find_matching_pairs(profiles),
        "master_id",
        "listing_count",
    )
    survivorship_exprs = [
        f"min_by({name}, struct(-completeness, provider_id)) FILTER (WHERE {name} IS NOT NULL) AS {name}"
        for name in _MASTER_FIELDS
    ]
    master_records = members.groupBy("master_id").agg(*map(F.expr, survivorship_exprs))
    return join_skewed(
        members.select("provider_id", "master_id", "listing_count"),
        master_records,
        ["master_id"],
    ).selectExpr(
        "provider_id",
        "master_id",
        "provider_id = master_id AS is_master",
        "listing_count",
        *(f"{name}.*" if name == "point" else name for name in _MASTER_FIELDS),
    )
