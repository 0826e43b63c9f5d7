"""The lake's storage layers.

One object supplies every path, so no job composes locations on its own:

* ``raw``          - deliveries as they arrive (CSV, JSON, Parquet).
* ``processed``    - typed Parquet, one dataset per feed.
* ``presentation`` - joined and aggregated reporting tables.
* ``cleaned``      - the lending layer's cleaned, keyed tables.
* ``checkpoints``  - streaming progress and lineage cuts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from strata.session import new_run_folder


@dataclass(frozen=True)
class Layout:
    raw: str
    processed: str
    presentation: str
    cleaned: str
    checkpoints: str

    @classmethod
    def under(cls, root: str) -> "Layout":
        root = root.rstrip("/")
        return cls(
            raw=f"{root}/raw",
            processed=f"{root}/processed",
            presentation=f"{root}/presentation",
            cleaned=f"{root}/cleaned",
            checkpoints=f"{root}/checkpoints",
        )

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "Layout":
        """A new, empty lake under the cluster's shared folder."""
        return cls.under(new_run_folder(spark, name))

    def processed_path(self, dataset: str) -> str:
        return f"{self.processed}/{dataset}"

    def presentation_path(self, dataset: str) -> str:
        return f"{self.presentation}/{dataset}"

    def cleaned_path(self, dataset: str) -> str:
        return f"{self.cleaned}/{dataset}"

    def raw_path(self, feed_location: str) -> str:
        return f"{self.raw}/{feed_location}"

    def checkpoint_path(self, name: str) -> str:
        return f"{self.checkpoints}/{name}"
