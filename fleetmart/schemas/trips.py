"""Schema and code lookups for the monthly taxi trip files."""

# The 20 trip fields and their types, in table order.
TRIP_FIELDS = {
    "vendorid": "bigint",
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "ratecodeid": "bigint",
    "store_and_fwd_flag": "string",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
    "cbd_congestion_fee": "double",
}
TRIP_LINEAGE = {
    "_source_file": "string",
    "_source_year": "int",
    "_source_month": "int",
    "_loaded_at": "timestamp_ntz",
}
RAW_TRIP_SCHEMA = ", ".join(
    f"{name} {sql_type}" for name, sql_type in (TRIP_FIELDS | TRIP_LINEAGE).items()
)

PICKUP_TIME_COLUMN = "tpep_pickup_datetime"
DROPOFF_TIME_COLUMN = "tpep_dropoff_datetime"
# Rows that match on these columns are duplicates of the same trip.
TRIP_NATURAL_KEY = (
    "vendorid",
    PICKUP_TIME_COLUMN,
    DROPOFF_TIME_COLUMN,
    "pulocationid",
    "dolocationid",
    "total_amount",
)

# Labels for the payment, rate and vendor codes in the trip files.
PAYMENT_LABELS = {
    0: "Flex Fare",
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
RATE_LABELS = {
    1: "Standard rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated fare",
    6: "Group ride",
    99: "Null/unknown",
}
VENDOR_LABELS = {
    1: "Creative Mobile Technologies, LLC",
    2: "Curb Mobility, LLC",
    6: "Myle Technologies Inc",
    7: "Helix",
}
# Dimension name -> (trip column containing the code, code labels).
CODE_DIMENSIONS = {
    "payment": ("payment_type", PAYMENT_LABELS),
    "rate": ("ratecodeid", RATE_LABELS),
    "vendor": ("vendorid", VENDOR_LABELS),
}

# Labels for the four six-hour periods of the day, starting at midnight.
DAY_PERIODS = ("Madrugada", "Mañana", "Tarde", "Noche")

ZONE_SCHEMA = "locationid bigint, borough string, zone_name string, service_zone string"
