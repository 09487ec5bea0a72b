"""Column lists and declared schemas of the raw, staged and fact tables."""

from pyspark.sql import types as T

# Business fields of a raw request record, in the API's field layout.
RAW_BUSINESS_COLUMNS = [
    "sr_number", "sr_type", "sr_short_code", "created_department", "owner_department",
    "status", "origin", "created_date", "last_modified_date", "closed_date",
    "street_address", "city", "state", "zip_code", "street_number", "street_direction",
    "street_name", "street_type", "duplicate", "legacy_record", "parent_sr_number",
    "community_area", "ward", "electrical_district", "electricity_grid", "police_sector",
    "police_district", "police_beat", "precinct", "created_hour", "created_day_of_week",
    "created_month", "x_coordinate", "y_coordinate", "latitude", "longitude", "location",
]

LOCATION_TYPE = T.StructType([
    T.StructField("latitude", T.StringType()),
    T.StructField("longitude", T.StringType()),
    T.StructField("human_address", T.StringType()),
])

_BOOLEAN_FIELDS = {"duplicate", "legacy_record"}


def _raw_field(name: str) -> T.StructField:
    if name in _BOOLEAN_FIELDS:
        return T.StructField(name, T.BooleanType())
    if name == "location":
        return T.StructField(name, LOCATION_TYPE)
    return T.StructField(name, T.StringType())


# Declared schema of a raw record: everything is text as the API sends it,
# except the two flags and the nested location object. Declaring it up front
# means a sparse first batch can never freeze an incomplete schema.
RAW_RECORD_SCHEMA = T.StructType([_raw_field(c) for c in RAW_BUSINESS_COLUMNS])

# Columns that identify one stored version of a request.
VERSION_KEY = ["sr_number", "last_modified_date"]

# Staged text columns that are only trimmed.
TRIMMED_TEXT_COLUMNS = [
    "sr_number", "owner_department", "origin", "created_department", "street_address",
    "street_number", "street_direction", "street_name", "street_type", "city", "state",
    "zip_code", "electricity_grid",
]
TIMESTAMP_COLUMNS = ["created_date", "last_modified_date", "closed_date"]
AREA_INT_COLUMNS = ["community_area", "ward", "created_hour", "created_day_of_week", "created_month"]
LATLON_COLUMNS = ["latitude", "longitude"]
DISTRICT_INT_COLUMNS = ["electrical_district", "police_sector", "police_district", "police_beat", "precinct"]
PROJECTED_COLUMNS = ["x_coordinate", "y_coordinate"]
INT_COLUMNS = AREA_INT_COLUMNS + DISTRICT_INT_COLUMNS
DOUBLE_COLUMNS = LATLON_COLUMNS + PROJECTED_COLUMNS

# Staged column order (37 columns).
STAGED_COLUMNS = (
    TRIMMED_TEXT_COLUMNS + TIMESTAMP_COLUMNS + AREA_INT_COLUMNS + LATLON_COLUMNS
    + DISTRICT_INT_COLUMNS + PROJECTED_COLUMNS
    + ["duplicate", "legacy_record", "parent_sr_number", "location", "status", "sr_type", "sr_short_code"]
)

FACT_COLUMNS = STAGED_COLUMNS + ["ward_version_key", "boundary_version"]

SCD_COLUMNS = ["scd_id", "scd_updated_at", "scd_valid_from", "scd_valid_to"]

DIMENSION_COLUMNS = ["ward_version_key", "ward", "boundary_version", "valid_from", "valid_to"]
