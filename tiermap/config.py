"""Business rules and constants shared by all jobs."""

from dataclasses import dataclass

# Labels used in landed data: the source partition values of the two lookup jobs, and the label that
# the ratings job writes to each row.
RATINGS_SOURCE = "google_places"
LOCATIONS_SOURCE = "places_details"
RATING_LABEL = "google_places_v1"

# Quality tiers, best first.
TIERS = ("Gold", "Silver", "Bronze")


@dataclass(frozen=True)
class Rules:
    """Tier thresholds and home market settings for a provider directory."""

    gold_rating: float = 3.8
    gold_reviews: int = 30
    silver_rating: float = 3.0

    center_lat: float = 44.9778
    center_lon: float = -93.2650
    radius_mi: float = 35.0

    search_radius_m: int = 50_000
    default_city: str = "Minnesota"
    state: str = "MN"


DEFAULT_RULES = Rules()
