"""Schema and configuration of the feature tables."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import cycle

from fleetmart.operators.labels import label_columns, target_name
from fleetmart.operators.windows import FEATURE_KINDS, feature_family, lookback_days
from fleetmart.schemas.telemetry import COHORT_ATTRIBUTES, MEASURE_TYPE

IDENTITY_COLUMNS = {
    "smart_daily_key": "string",
    "ssd_key": "string",
    "disk_id": "bigint",
    "model_code": "string",
    "observation_date_key": "int",
    "observation_date": "date",
}

# Published tables by variant: raw and normalised values (RN), raw only (R) or normalised only (N).
FULL_VARIANT = "RN"
FEATURE_TABLES = {FULL_VARIANT: "features_rn", "R": "features_r", "N": "features_n"}
# Per-drive outcomes from which the labels are derived once the tables have been refreshed.
DRIVE_OUTCOMES = "feature_drive_outcomes"


@dataclass(frozen=True)
class FeatureSpec:
    """A feature table's attributes, window lengths and label horizon. The defaults produce 847 columns."""

    attributes: tuple[int, ...] = COHORT_ATTRIBUTES
    windows: tuple[int, ...] = (7, 14, 30)
    horizon: int = 30

    @property
    def labels(self) -> list[str]:
        return list(label_columns(self.horizon))

    @property
    def target(self) -> str:
        return target_name(self.horizon)

    @property
    def lookback(self) -> int:
        return lookback_days(self.windows)

    def measures(self, variant: str = FULL_VARIANT) -> list[str]:
        """Return the variant's measure columns, raw before normalised."""
        return [
            f"{prefix}_{attribute}"
            for prefix in variant.lower()
            for attribute in self.attributes
        ]

    def features(self, variant: str = FULL_VARIANT) -> list[str]:
        """Return the variant's measure columns, each followed by its rolling features."""
        return [
            name
            for measure in self.measures(variant)
            for name in feature_family(measure, self.windows)
        ]

    def columns(self, variant: str = FULL_VARIANT) -> list[str]:
        """Return all columns of the variant's table, in order."""
        return [*IDENTITY_COLUMNS, *self.features(variant), *self.labels]

    def unlabelled_columns(self, variant: str = FULL_VARIANT) -> list[str]:
        """Return the identity and feature columns, which do not depend on later dates."""
        return [*IDENTITY_COLUMNS, *self.features(variant)]

    def types(self) -> dict[str, str]:
        """Map each column of the full table to its data type."""
        family_types = [
            MEASURE_TYPE,
            *(dtype for dtype in FEATURE_KINDS.values() for _ in self.windows),
        ]
        return (
            IDENTITY_COLUMNS
            | dict(zip(self.features(), cycle(family_types)))
            | label_columns(self.horizon)
        )


ALL_FEATURES = FeatureSpec()
REALLOCATED_SECTORS_SPEC = FeatureSpec(attributes=(5,))
