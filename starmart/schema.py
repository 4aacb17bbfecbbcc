"""Column layouts, declared types and constraints of the staging and warehouse tables."""

from __future__ import annotations

# The 24 flattened user-record fields, in staging order, with their Spark types.
RECORD_FIELDS = [
    ("uuid", "string"),
    ("username", "string"),
    ("title", "string"),
    ("first_name", "string"),
    ("last_name", "string"),
    ("gender", "string"),
    ("email", "string"),
    ("phone", "string"),
    ("cell", "string"),
    ("nationality", "string"),
    ("street_number", "int"),
    ("street_name", "string"),
    ("city", "string"),
    ("state", "string"),
    ("country", "string"),
    ("postcode", "string"),
    ("latitude", "string"),
    ("longitude", "string"),
    ("timezone_offset", "string"),
    ("timezone_desc", "string"),
    ("dob_date", "string"),
    ("dob_age", "int"),
    ("registered_date", "string"),
    ("registered_age", "int"),
]
RECORD_COLUMNS = [name for name, _ in RECORD_FIELDS]
TEXT_RECORD_COLUMNS = [name for name, t in RECORD_FIELDS if t == "string"]

# Landed rows carry the batch and the extraction instant before the record.
LANDED_COLUMNS = ["batch_date", "extracted_at", *RECORD_COLUMNS]
STAGING_COLUMNS = ["batch_date", *RECORD_COLUMNS]

# Address natural key of the location dimension.
ADDRESS_KEY = ["street_number", "street_name", "postcode"]

# Attributes a type-1 user upsert overwrites on a match (username never changes).
USER_UPDATE_COLUMNS = ["title", "first_name", "last_name", "gender", "email", "phone", "cell", "nationality"]

# Declared warehouse tables, columns in order with Spark types.
DIM_USERS = [
    ("user_uuid", "string"),
    ("username", "string"),
    ("title", "string"),
    ("first_name", "string"),
    ("last_name", "string"),
    ("gender", "string"),
    ("email", "string"),
    ("phone", "string"),
    ("cell", "string"),
    ("nationality", "string"),
    ("updated_at", "timestamp_ntz"),
]
DIM_LOCATIONS = [
    ("location_key", "bigint"),
    ("street_number", "int"),
    ("street_name", "string"),
    ("city", "string"),
    ("state", "string"),
    ("country", "string"),
    ("postcode", "string"),
    ("latitude", "decimal(9,6)"),
    ("longitude", "decimal(9,6)"),
    ("timezone_offset", "string"),
    ("timezone_desc", "string"),
]
DIM_DATES = [
    ("date_key", "int"),
    ("full_date", "date"),
    ("year", "int"),
    ("month", "int"),
    ("day", "int"),
    ("quarter", "int"),
    ("day_of_week", "string"),
    ("is_weekend", "boolean"),
]
FACT_REGISTRATIONS = [
    ("registration_id", "bigint"),
    ("user_uuid", "string"),
    ("location_key", "bigint"),
    ("dob_date_key", "int"),
    ("reg_date_key", "int"),
    ("age_at_registration", "int"),
    ("current_age", "int"),
    ("registered_years", "int"),
    ("created_at", "timestamp_ntz"),
]
STAGING_USERS = [("batch_date", "date"), *RECORD_FIELDS]

WAREHOUSE_TABLES = {
    "staging_users": STAGING_USERS,
    "dim_users": DIM_USERS,
    "dim_locations": DIM_LOCATIONS,
    "dim_dates": DIM_DATES,
    "fact_user_registrations": FACT_REGISTRATIONS,
}


def ddl(fields: list[tuple[str, str]]) -> str:
    return ", ".join(f"{name} {t}" for name, t in fields)


def columns(fields: list[tuple[str, str]]) -> list[str]:
    return [name for name, _ in fields]


# Declared text length limits of the warehouse columns (characters).
USER_LENGTHS = {
    "user_uuid": 255,
    "username": 150,
    "title": 50,
    "first_name": 255,
    "last_name": 255,
    "gender": 50,
    "email": 255,
    "phone": 100,
    "cell": 100,
    "nationality": 10,
}
LOCATION_LENGTHS = {
    "street_name": 255,
    "city": 255,
    "state": 255,
    "country": 255,
    "postcode": 100,
    "timezone_offset": 50,
    "timezone_desc": 255,
}
FACT_LENGTHS = {"user_uuid": 255}

# Limits checked on staged columns before they load: each staged column takes
# the limit of the warehouse column it lands in.
STAGED_LENGTHS = {
    "uuid": 255,
    "username": 150,
    "title": 50,
    "first_name": 255,
    "last_name": 255,
    "gender": 50,
    "email": 255,
    "phone": 100,
    "cell": 100,
    "nationality": 10,
    "street_name": 255,
    "city": 255,
    "state": 255,
    "country": 255,
    "postcode": 100,
    "timezone_offset": 50,
    "timezone_desc": 255,
}

# Names of the five staging checks, in reporting order.
STAGING_CHECKS = [
    "dq_staging_not_empty",
    "dq_no_null_uuid",
    "dq_no_duplicate_uuid",
    "dq_required_fields_present",
    "dq_valid_dates",
]
