"""Loads of the user-registration star schema: three dimensions and the fact.

Every load audits its incoming rows before it returns anything to write, so
that a bad batch fails the run instead of leaving a half-loaded warehouse.
The audits read the inputs (one aggregate each); the outputs are computed
once, when they are written.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import CALENDAR_END, CALENDAR_START, completed_years, parse_day
from starmart.functions.numbers import coordinate_failure, to_coordinate
from starmart.functions.text import over_length
from starmart.operators import calendar, keys, merge
from starmart.schema import (
    ADDRESS_KEY,
    DIM_LOCATIONS,
    FACT_REGISTRATIONS,
    LOCATION_LENGTHS,
    USER_LENGTHS,
    USER_UPDATE_COLUMNS,
    columns,
)


class LoadAuditError(RuntimeError):
    """Incoming rows that a load would reject; raised before anything is written."""


def ntz(ts: dt.datetime) -> Column:
    """A wall-clock TIMESTAMP_NTZ literal."""
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")


def _any(preds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, preds)


def _raise_if(counts: dict[str, int], what: str) -> None:
    bad = {k: v for k, v in counts.items() if v}
    if bad:
        raise LoadAuditError(f"{what}: " + ", ".join(f"{k}={v}" for k, v in bad.items()))


def ddl_of(table: str) -> str:
    """Declared columns of a warehouse table as a DDL string (for empty tables)."""
    from starmart.schema import WAREHOUSE_TABLES, ddl

    return ddl(WAREHOUSE_TABLES[table])


def has_address() -> Column:
    return ~_any([F.col(k).isNull() for k in ADDRESS_KEY])


# ----------------------------------------------------------------- users


def audit_user_source(staged: DataFrame) -> None:
    """Refuse a batch the user upsert cannot apply.

    A NULL or repeated uuid, or a row with a NULL or over-long required value.
    Stored users never fail a load: the upsert leaves their usernames alone.
    """
    per_key = staged.groupBy("uuid").agg(F.count(F.lit(1)).alias("n"))
    key_counts = per_key.agg(
        F.count_if(F.col("uuid").isNull()).alias("null_uuid"),
        F.count_if(F.col("uuid").isNotNull() & (F.col("n") > 1)).alias("repeated_uuid"),
    ).first()
    limits = {("uuid" if c == "user_uuid" else c): n for c, n in USER_LENGTHS.items()}
    src = staged.agg(
        F.count_if(_any([F.col(c).isNull() for c in ("username", "first_name", "last_name")])).alias("null_name"),
        F.count_if(_any([over_length(c, n) for c, n in limits.items()])).alias("over_length"),
    ).first()
    _raise_if(
        {
            "null_uuid": key_counts["null_uuid"],
            "repeated_uuid": key_counts["repeated_uuid"],
            "null_name": src["null_name"],
            "over_length": src["over_length"],
        },
        "user load refused",
    )


def changed_users(users: DataFrame, staged: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Only the rows of users that one staged batch overwrites or adds: all that a load has to write."""
    matched = merge.within_batch(users, merge.sized(staged.select(F.col("uuid").alias("user_uuid"))), ["user_uuid"])
    return load_users(matched, staged, as_of, audit=False)


def load_users(users: DataFrame, staged: DataFrame, as_of: dt.datetime, audit: bool = True) -> DataFrame:
    """The user dimension after a type-1 upsert of one staged batch."""
    if audit:
        audit_user_source(staged)
    insert_map = {"user_uuid": F.col("s.uuid"), "username": F.col("s.username")}
    insert_map.update({c: F.col(f"s.{c}") for c in USER_UPDATE_COLUMNS})
    return merge.type1_upsert(
        users, staged, "user_uuid", "uuid", USER_UPDATE_COLUMNS, insert_map, "updated_at", ntz(as_of)
    )


# ------------------------------------------------------------- locations


def audit_coordinates(staged: DataFrame) -> None:
    row = staged.agg(
        F.count_if(coordinate_failure("latitude").isNotNull() | coordinate_failure("longitude").isNotNull()).alias("n")
    ).first()
    _raise_if({"unloadable_coordinates": row["n"]}, "location load refused")


def new_locations(locations: DataFrame, staged: DataFrame, null_safe_keys: bool = False) -> DataFrame:
    """New address rows of a batch, without keys.

    One row per new complete address key (from the staged row with the
    lowest uuid), plus one row per staged row with a NULL key part, which
    never conflicts with anything. With ``null_safe_keys`` a NULL part
    compares equal to NULL, so such addresses are deduplicated too.
    """
    cols = ["uuid", *[c for c in columns(DIM_LOCATIONS) if c != "location_key"]]
    rows = staged.select(*cols)
    if null_safe_keys:
        every = merge.first_per_key(rows, ADDRESS_KEY, ["uuid"], cols)
        return merge.new_keys_only(every, locations, ADDRESS_KEY, null_safe=True).select(*cols)
    complete = merge.first_per_key(rows.where(has_address()), ADDRESS_KEY, ["uuid"], cols)
    fresh = merge.new_keys_only(complete, merge.within_batch(locations, merge.sized(rows), ADDRESS_KEY), ADDRESS_KEY)
    partial = rows.where(~has_address())
    return fresh.select(*cols).unionByName(partial)


def load_locations(
    locations: DataFrame, staged: DataFrame, audit: bool = True, null_safe_keys: bool = False
) -> DataFrame:
    """Keyed new rows of the location dimension (to append); existing rows never change.

    Keys continue after the current largest key, dense, in address order.
    """
    if audit:
        audit_coordinates(staged)
    new = new_locations(locations, staged, null_safe_keys).withColumns(
        {"latitude": to_coordinate("latitude"), "longitude": to_coordinate("longitude")}
    )
    start = keys.max_key(locations, "location_key")
    keyed = keys.assign_keys(new, [*ADDRESS_KEY, "uuid", "city"], "location_key", start)
    if audit:
        n = keyed.agg(F.count_if(_any([over_length(c, m) for c, m in LOCATION_LENGTHS.items()]))).first()[0]
        _raise_if({"over_length": n}, "location load refused")
    return keyed.select(*columns(DIM_LOCATIONS))


# ----------------------------------------------------------------- dates


def new_dates(dates: DataFrame, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """Days of the calendar range the dates dimension lacks (to append)."""
    return calendar.add_missing_days(dates, dates.sparkSession, start, end)


# ------------------------------------------------------------------ facts


def audit_fact_dates(staged: DataFrame) -> None:
    def invalid(c: str) -> Column:
        return F.col(c).isNotNull() & parse_day(c).isNull()

    n = staged.agg(F.count_if(invalid("dob_date") | invalid("registered_date"))).first()[0]
    _raise_if({"invalid_dates": n}, "fact load refused")


def new_facts(
    facts: DataFrame,
    locations: DataFrame,
    dates: DataFrame,
    staged: DataFrame,
    as_of: dt.datetime,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
    registered_years_to_as_of: bool = False,
    null_safe_keys: bool = False,
) -> DataFrame:
    """Fact rows of users seen for the first time, without registration ids.

    The address lookup uses one location per complete address key; the
    dates dimension holds one row per day of a bounded range, so both date
    lookups broadcast it. By default ``registered_years`` repeats the age at
    registration (as the warehouse always has); ``registered_years_to_as_of``
    counts years from registration to ``as_of`` instead. ``null_safe_keys``
    lets an address with a NULL part match a location holding the same NULL.
    """
    staged = merge.sized(staged)
    usable = locations if null_safe_keys else merge.within_batch(locations.where(has_address()), staged, ADDRESS_KEY)
    loc = usable.groupBy(*ADDRESS_KEY).agg(F.min("location_key").alias("location_key"))
    in_calendar = (F.col("full_date") >= F.lit(start)) & (F.col("full_date") <= F.lit(end))
    day = F.broadcast(dates.where(in_calendar).select("full_date", "date_key"))
    keep = F.col("uuid").isNotNull() if null_safe_keys else F.col("uuid").isNotNull() & has_address()
    rows = staged.where(keep).select(
        "uuid", *ADDRESS_KEY, parse_day("dob_date").alias("dob"), parse_day("registered_date").alias("reg")
    )
    if null_safe_keys:
        lk = loc.select(*[F.col(k).alias(f"_l_{k}") for k in ADDRESS_KEY], "location_key")
        cond = reduce(lambda a, b: a & b, [rows[k].eqNullSafe(lk[f"_l_{k}"]) for k in ADDRESS_KEY])
        by_address = rows.join(lk, cond).drop(*[f"_l_{k}" for k in ADDRESS_KEY])
    else:
        by_address = rows.join(loc, ADDRESS_KEY)
    matched = (
        by_address
        .join(day.select(F.col("full_date").alias("dob"), F.col("date_key").alias("dob_date_key")), "dob")
        .join(day.select(F.col("full_date").alias("reg"), F.col("date_key").alias("reg_date_key")), "reg")
    )
    one = merge.first_per_key(matched, ["uuid"], ["location_key", "dob", "reg"], ["uuid", "location_key", "dob", "reg", "dob_date_key", "reg_date_key"])
    known = merge.within_batch(facts.select(F.col("user_uuid").alias("uuid")), staged, ["uuid"])
    fresh = one.join(known.distinct().hint("merge"), "uuid", "left_anti")  # both sides are shuffled by uuid already
    as_of_day = F.lit(as_of.date())
    age = completed_years("dob", "reg")
    years = completed_years("reg", as_of_day) if registered_years_to_as_of else age
    return fresh.select(
        F.col("uuid").alias("user_uuid"),
        "location_key",
        "dob_date_key",
        "reg_date_key",
        age.alias("age_at_registration"),
        completed_years("dob", as_of_day).alias("current_age"),
        years.alias("registered_years"),
        ntz(as_of).alias("created_at"),
    )


def load_facts(
    facts: DataFrame,
    locations: DataFrame,
    dates: DataFrame,
    staged: DataFrame,
    as_of: dt.datetime,
    audit: bool = True,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
    null_safe_keys: bool = False,
) -> DataFrame:
    """Keyed new fact rows (to append); existing facts never change."""
    if audit:
        audit_fact_dates(staged)
    new = new_facts(facts, locations, dates, staged, as_of, start, end, null_safe_keys=null_safe_keys)
    start = keys.max_key(facts, "registration_id")
    keyed = keys.assign_keys(new, ["user_uuid"], "registration_id", start)
    return keyed.select(*columns(FACT_REGISTRATIONS))

