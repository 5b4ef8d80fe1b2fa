"""Storage paths and catalog table names for a provider directory's data lake."""

import hashlib
import re
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tiermap.sources.scratch import create_scratch_folder

# Medallion layers for raw, cleaned and serving data. These are unrelated to the quality tiers.
LAYERS = ("bronze", "silver", "gold")


@dataclass(frozen=True)
class Lake:
    """A data lake, defined by a root path and a name that prefixes its three catalog databases."""

    root: str
    name: str = "directory"

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[a-z][a-z0-9_]*", self.name):
            raise ValueError(
                f"A lake's name must be a lower-case SQL identifier, not {self.name!r}"
            )

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Lake":
        """Return a lake named by a hash of `root`. Without a root, create an empty one that is deleted on exit."""
        root = root or create_scratch_folder(spark, "lake")
        return cls(root, f"lake_{hashlib.sha256(root.encode()).hexdigest()[:12]}")

    @property
    def inbox(self) -> str:
        """Path to the provider input files, with one subdirectory per run date."""
        return f"{self.root}/data/bronze"

    @property
    def ratings(self) -> str:
        """Path to raw ratings, partitioned by source and run date. `datasets.get_ratings_dataset` follows redirects."""
        return f"{self.root}/bronze/ratings"

    @property
    def locations(self) -> str:
        """Path to raw locations, partitioned by source and run date."""
        return f"{self.root}/bronze/locations"

    @property
    def responses(self) -> str:
        """Path to raw responses from live API lookups."""
        return f"{self.root}/bronze/responses"

    @property
    def market_export(self) -> str:
        """Path to the per-market provider directory exports."""
        return f"{self.root}/exports/market_directories"

    def enriched_providers(self, run_date: str) -> str:
        """Return the path to a run's providers enriched with contact details."""
        return f"{self.root}/bronze/providers/run_date={run_date}"

    def quarantine(self, record_type: str, run_date: str | None = None) -> str:
        """Return the quarantine path for a record type, optionally limited to one run date."""
        base_dir = f"{self.root}/quarantine/{record_type}"
        return f"{base_dir}/run_date={run_date}" if run_date else base_dir

    def export(self, run_date: str) -> str:
        """Return the path to a run's provider map export."""
        return f"{self.root}/exports/provider_directory/{run_date}/provider_map.csv"

    def database(self, layer: str) -> str:
        """Return the catalog database name for a layer."""
        return f"{self.name}_{layer}"

    def table(self, layer: str, name: str) -> str:
        """Return the database-qualified name of a table or view."""
        return f"{self.database(layer)}.{name}"

    def warehouse(self, layer: str) -> str:
        """Return the warehouse directory for a layer's native tables."""
        return f"{self.root}/warehouse/{layer}"
