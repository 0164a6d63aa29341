"""The SMART attribute registry and the schemas of the drive telemetry files.

Every attribute X has a raw value ``r_X`` and a vendor-normalised value ``n_X``. Null means
"not reported" and is never replaced by zero.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

# SMART attribute IDs, in the column order of the daily files.
ATTRIBUTES = (
    1,
    2,
    3,
    4,
    5,
    6,
    7,
    8,
    9,
    10,
    11,
    12,
    13,
    170,
    171,
    172,
    173,
    174,
    177,
    180,
    181,
    182,
    183,
    184,
    187,
    188,
    189,
    190,
    191,
    192,
    193,
    194,
    195,
    196,
    197,
    198,
    199,
    200,
    204,
    205,
    206,
    207,
    211,
    233,
    240,
    241,
    242,
    244,
    245,
    175,
    232,
)
# Attributes that no drive model reports.
UNREPORTED_ATTRIBUTES = (
    2,
    3,
    4,
    6,
    7,
    8,
    10,
    11,
    13,
    189,
    191,
    193,
    200,
    204,
    205,
    207,
    240,
)
# Attributes reported only by models outside the cohort.
NON_COHORT_ATTRIBUTES = (175, 177, 181, 182, 190, 192, 232, 233, 241, 242, 244, 245)

# The target drive model for failure prediction.
COHORT_MODEL = "MC1"
# Calendar years covered by the telemetry and its failure labels.
COVERED_YEARS = (2018, 2019)

RETAINED_ATTRIBUTES = tuple(a for a in ATTRIBUTES if a not in UNREPORTED_ATTRIBUTES)
COHORT_ATTRIBUTES = tuple(
    a for a in RETAINED_ATTRIBUTES if a not in NON_COHORT_ATTRIBUTES
)


def get_measure_columns(
    attributes: Iterable[int], prefix_order: str = "nr"
) -> tuple[str, ...]:
    """Return both measure column names per attribute. Tables put ``n`` first; null signatures put ``r`` first."""
    return tuple(
        f"{prefix}_{attribute}" for attribute in attributes for prefix in prefix_order
    )


def get_measure_pairs(attributes: Iterable[int]) -> dict[int, tuple[str, str]]:
    """Map each attribute to its raw and normalised column names."""
    return {attribute: (f"r_{attribute}", f"n_{attribute}") for attribute in attributes}


MEASURES = get_measure_columns(ATTRIBUTES)
RETAINED_MEASURES = get_measure_columns(RETAINED_ATTRIBUTES)
COHORT_MEASURES = get_measure_columns(COHORT_ATTRIBUTES)
MEASURE_TYPE = "decimal(38,6)"

# Disk IDs are not unique across models, so a drive needs a composite key.
DRIVE_KEY_COLUMNS = ("disk_id", "model_code")
DRIVE_DAY_KEY_COLUMNS = (*DRIVE_KEY_COLUMNS, "observation_date")
RECORD_KEY = ("source_archive", "source_file", "source_row")

READING_FIELDS = ("disk_id", "ds", "model", *MEASURES)
FAILURE_FIELDS = ("model", "failure_time", "disk_id")

LINEAGE_SCHEMA = (
    "source_archive string, source_file string, source_row bigint, source_date date"
)
STAGED_SCHEMA = ", ".join(
    [LINEAGE_SCHEMA, *(f"{name} string" for name in READING_FIELDS)]
)
RAW_SCHEMA = (
    f"{LINEAGE_SCHEMA}, source_sha256 string, raw_record string, ingested_at timestamp"
)
_READING_TYPES = {
    "disk_id": "bigint",
    "model_code": "string",
    "observation_date": "date",
    "ingested_at": "timestamp",
    **dict.fromkeys(MEASURES, MEASURE_TYPE),
}


def get_reading_schema(columns: Iterable[str]) -> str:
    """Return the DDL schema string for the given typed reading columns."""
    return ", ".join(f"{name} {_READING_TYPES[name]}" for name in columns)


@dataclass(frozen=True)
class Dataset:
    """A source archive type: the header of its CSV files and whether they are named by date."""

    name: str
    header: tuple[str, ...]
    dated: bool

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"


READING_DATASETS = tuple(
    Dataset(f"smart_{year}", READING_FIELDS, dated=True) for year in COVERED_YEARS
)
FAILURE_DATASET = Dataset("failure_labels", FAILURE_FIELDS, dated=False)
DATASETS = {dataset.name: dataset for dataset in (*READING_DATASETS, FAILURE_DATASET)}
