"""Jobs that put stored data right afterwards: erased responses, rejected rows, copied tables and wrong batches."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import CALENDAR_END, CALENDAR_START, in_range, parse_day
from starmart.functions.numbers import coordinate_failure
from starmart.functions.text import is_blank, over_length
from starmart.operators import star
from starmart.plans import audit_reports, daily, lifecycle
from starmart.schema import DIM_USERS, FACT_REGISTRATIONS, LOCATION_LENGTHS, RECORD_COLUMNS, STAGED_LENGTHS, STAGING_COLUMNS, USER_LENGTHS, columns
from starmart.session import fresh_dir
from starmart.sources import landing, responses, tables
from starmart.sources.warehouse import Warehouse

DEFAULT_RETRACTED = dt.date(2026, 5, 1)


def set_apart(rows: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write ``rows`` once under ``path`` and return those without a ``reason``, and the quarantine of those with one."""
    rows = rows.withColumn("quarantined", F.col("reason").isNotNull())
    rows.write.mode("overwrite").partitionBy("quarantined").parquet(path)
    stored = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored.where("NOT quarantined").drop("quarantined", "reason"), stored.where("quarantined").drop("quarantined")


# ------------------------------------------------------- erasure from responses


def erase_users_from_responses(spark: SparkSession, base: str) -> DataFrame:
    """Records removed and left per stored response after erasing all requested users."""
    requested = lifecycle.requested_users(spark, base).where("requested != ''")
    return erase_from_responses(tables.api_responses(spark, base), requested, fresh_dir(spark, "erased_responses"))


def erase_from_responses(stored: DataFrame, requested: DataFrame, root: str) -> DataFrame:
    """Write ``stored`` without the requested users to ``<root>/api_responses.parquet``, and report on each response.

    ``requested`` has distinct lower-case uuids in column ``requested``. Their
    records leave the ``results`` of a response. A body without readable results
    that mentions one of them becomes NULL. All other bodies stay as they are.
    """
    spark = stored.sparkSession
    parsed = responses.parse(stored)
    uuids = F.transform("results", lambda rec: F.lower(responses.text_at(rec, "$.login.uuid")))
    named = parsed.select("request_id", uuids.alias("uuids"), F.when(F.col("results").isNull(), F.lower("body")).alias("text"))
    named.write.mode("overwrite").parquet(f"{root}/named")
    named = spark.read.schema(named.schema).parquet(f"{root}/named")

    records = named.select("request_id", F.posexplode("uuids").alias("position", "requested"))
    removed = records.join(requested, "requested", "left_semi").groupBy("request_id").agg(F.collect_set("position").alias("removed"))
    lengths = [r[0] for r in requested.select(F.char_length("requested")).distinct().collect()]  # one or two, as uuids are alike
    dropped = mentions(named.where("text IS NOT NULL"), requested, lengths).select("request_id", F.lit(True).alias("body_dropped"))
    changes = removed.join(dropped, "request_id", "full_outer")
    changes.write.mode("overwrite").parquet(f"{root}/changes")  # stored, so that its size decides how it is joined
    changes = spark.read.schema(changes.schema).parquet(f"{root}/changes")

    body = F.when(F.col("body_dropped"), None).when(F.col("removed").isNotNull(), responses.without_results("body", "removed")).otherwise(F.col("body"))
    cleaned = stored.join(changes, "request_id", "left").withColumn("body", body).select(*stored.columns)
    cleaned.write.mode("overwrite").parquet(f"{root}/api_responses.parquet")

    count = lambda c: F.coalesce(F.when(F.col(c).isNotNull(), F.size(c)), F.lit(0)).cast("bigint")
    return named.join(changes, "request_id", "left").select(
        "request_id", count("removed").alias("records_removed"), (count("uuids") - count("removed")).alias("records_left"),
        F.coalesce("body_dropped", F.lit(False)).alias("body_dropped"),
    )


def mentions(texts: DataFrame, requested: DataFrame, lengths: list[int]) -> DataFrame:
    """The ``request_id`` of each text that holds a requested value anywhere.

    Every stretch of a text as long as a requested value is compared with all
    of them in one equality join.
    """
    patterns = F.array(*[F.lit(f"(?s)(?=(.{{{n}}}))") for n in lengths]).cast("array<string>")
    stretches = texts.select("request_id", "text", F.explode(patterns).alias("pattern")).select(
        "request_id", F.explode(F.regexp_extract_all("text", F.col("pattern"), F.lit(1))).alias("requested")
    )
    return stretches.join(requested, "requested", "left_semi").select("request_id").distinct()


# ------------------------------------------------------- rejected batches


def recover_rejected_batches(spark: SparkSession, base: str, as_of: dt.datetime = daily.DEFAULT_AS_OF) -> DataFrame:
    """The users that the warehouse lacked only because their batches were rejected for other rows."""
    root = fresh_dir(spark, "recovered")
    return recover_users(daily.open_warehouse(spark, base, f"{root}/warehouse"), tables.landed_users(spark, base), root, as_of)


def unsound(repeated: Column) -> Column:
    """Everything that keeps a landed row out of the warehouse, as comma-separated text, or NULL."""
    faults = {"repeated_uuid": repeated, "missing_username": F.col("username").isNull()}
    faults |= {f"blank_{c}": is_blank(c) for c in ("uuid", "first_name", "last_name", "email")}
    faults |= {f"invalid_{c}": parse_day(c).isNull() for c in ("dob_date", "registered_date")}
    faults |= {f"too_long_{c}": over_length(c, n) for c, n in STAGED_LENGTHS.items()}
    faults |= {f"unreadable_{c}": coordinate_failure(c).isNotNull() for c in ("latitude", "longitude")}
    text = F.concat_ws(",", *[F.when(fault, F.lit(name)) for name, fault in faults.items()])
    return F.when(text != "", text)


def recover_users(wh: Warehouse, landed: DataFrame, root: str, as_of: dt.datetime) -> DataFrame:
    """Load the sound rows of rejected batches whose users are unknown, each user from the latest one.

    The users, their addresses and their facts are loaded like one batch. The
    unsound rows stay under ``<root>/rejected_rows``, with reasons.
    """
    verdicts = audit_reports.batch_acceptance(landed.select(*STAGING_COLUMNS)).select("batch_date", "accepted").collect()
    of = lambda accepted: landed.where(F.col("batch_date").isin([v.batch_date for v in verdicts if v.accepted == accepted]))
    rejected = of(False).distinct()
    key = ["batch_date", "uuid"]
    repeated = rejected.groupBy(*key).agg(F.count("*").alias("n")).where("n > 1 AND uuid IS NOT NULL")
    judged = rejected.join(repeated, key, "left").withColumn("reason", unsound(F.col("n").isNotNull())).drop("n")
    sound, _ = set_apart(judged, f"{root}/rejected_rows")

    latest = sound.groupBy("uuid").agg(F.max_by(F.struct(*[c for c in STAGING_COLUMNS if c != "uuid"]), "batch_date").alias("row"))
    stored = wh.read("dim_users", [as_of.date()]).select(F.col("user_uuid").alias("uuid"))
    new = latest.join(stored, "uuid", "left_anti").join(of(True).select("uuid"), "uuid", "left_anti").select("uuid", "row.*")
    new.select(*STAGING_COLUMNS).write.mode("overwrite").parquet(f"{root}/recovered_users")
    staged = landed.sparkSession.read.schema(new.select(*STAGING_COLUMNS).schema).parquet(f"{root}/recovered_users")
    daily.load_dimensions(wh, staged, as_of)
    daily.load_fact(wh, staged, as_of)
    attributes = [c for c in columns(DIM_USERS) if c in RECORD_COLUMNS]
    return staged.select(F.col("uuid").alias("user_uuid"), *attributes, "batch_date")


# ------------------------------------------------------- copied tables


def repair_warehouse_tables(spark: SparkSession, base: str) -> DataFrame:
    """The fact table after all three warehouse tables were made to keep their declared constraints."""
    return repair_tables(spark, base, fresh_dir(spark, "repaired"))[audit_reports.FACTS]


def repair_tables(spark: SparkSession, base: str, root: str) -> dict[str, DataFrame]:
    """Repair the user, location and fact tables of ``base`` and return them by name.

    Each is written under ``root`` with its removed rows in quarantine. Of
    repeated users the one updated last stays, of repeated addresses the one
    with the lowest key, and of a user's facts the one with the lowest id. Facts
    move from a removed repeat of an address to the one that stays.
    """
    users, locations, facts = (_with_faults(spark, base, name) for name in (audit_reports.USERS, audit_reports.LOCATIONS, audit_reports.FACTS))
    users = _mark_repeats(users, ["user_uuid"], F.max, ["updated_at"])
    users, _ = set_apart(users.drop("row"), f"{root}/{audit_reports.USERS}")

    address = ["street_number", "street_name", "postcode"]
    locations = _mark_repeats(_mark_repeats(locations, ["location_key"], F.min, []), address, F.min, ["location_key"])
    locations, gone = set_apart(locations.drop("row"), f"{root}/{audit_reports.LOCATIONS}")
    replaced = gone.where(F.col("reason") == _repeated(address)).select("location_key", *address)
    moved = replaced.join(locations.select(F.col("location_key").alias("new_key"), *address), address).select("location_key", "new_key")
    left = locations.select("location_key", F.col("location_key").alias("new_key")).unionByName(moved)

    known = users.select("user_uuid", F.lit(True).alias("known"))
    checked = facts.join(known, "user_uuid", "left").join(left, "location_key", "left")
    orphan = [
        F.when(F.col("user_uuid").isNotNull() & F.col("known").isNull(), "unknown_user"),
        F.when(F.col("location_key").isNotNull() & F.col("new_key").isNull(), "unknown_location"),
        *[F.when(audit_reports.off_calendar(c), f"unknown_{c}") for c in ("dob_date_key", "reg_date_key")],
    ]
    # Kept in one place, as each search for repeats reads it twice.
    checked = checked.withColumn("reason", F.coalesce("reason", *orphan)).drop("known").checkpoint()
    facts = _mark_repeats(_mark_repeats(checked, ["registration_id"], F.min, []), ["user_uuid"], F.min, ["registration_id"])
    key = F.when(F.col("reason").isNull(), F.col("new_key")).otherwise(F.col("location_key"))
    facts, _ = set_apart(facts.withColumn("location_key", key).select(*columns(FACT_REGISTRATIONS), "reason"), f"{root}/{audit_reports.FACTS}")
    return {audit_reports.USERS: users, audit_reports.LOCATIONS: locations, audit_reports.FACTS: facts}


def _with_faults(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A stored table with the place of each ``row`` in its files, and the ``reason`` why the row alone can't stay."""
    faults = [F.when(F.col(c).isNull(), f"missing_{c}") for c in audit_reports.NOT_NULL_SPEC[name]]
    faults += [F.when(over_length(c, n), f"too_long_{c}") for c, n in audit_reports.LENGTH_SPEC[name].items()]
    row = F.struct("_metadata.file_path", "_metadata.row_index")
    return tables.read_table(spark, base, name).select("*", row.alias("row"), F.coalesce(*faults).alias("reason"))


def _repeated(key: list[str]) -> str:
    return "repeated_" + "_".join(key)


def _mark_repeats(rows: DataFrame, key: list[str], pick: Callable[[Column], Column], order: list[str]) -> DataFrame:
    """Give all rows of a key but one a reason: the least or greatest in ``order`` stays, by ``pick``. NULL keys may repeat."""
    whole = F.col("reason").isNull()
    for c in key:
        whole &= F.col(c).isNotNull()
    stays = rows.where(whole).groupBy(*key).agg(pick(F.struct(*order, "row"))["row"].alias("stays"))
    repeat = F.when(F.col("row") != F.col("stays"), _repeated(key))
    return rows.join(stays, key, "left").withColumn("reason", F.coalesce("reason", repeat)).select(*rows.columns)


# ------------------------------------------------------- wrong batches


def retract_loaded_batch(spark: SparkSession, base: str, batch_date: dt.date = DEFAULT_RETRACTED) -> DataFrame:
    """What becomes of each user of one loaded batch when the batch is taken back.

    The landed history is loaded first, as the given tables were stored before it.
    """
    root, table = fresh_dir(spark, "retracted"), landing.create_table(spark)
    landing.fill_table(table, tables.landed_users(spark, base))
    wh = daily.load_history(daily.open_warehouse(spark, base, f"{root}/warehouse"), landing.read_table(spark, table))
    return retract_batch(wh, table, batch_date, root)


def retract_batch(wh: Warehouse, table: str, batch_date: dt.date, root: str) -> DataFrame:
    """Leave users and facts of a warehouse as if one batch of landing table ``table`` had never been loaded.

    Returns one row per user of the batch; none if it was never accepted. The
    batch leaves the landing table last, so a stopped run can be repeated.
    Addresses that only this batch brought stay, as they harm nobody.
    """
    spark = wh.spark
    landed = landing.read_table(spark, table)
    verdicts = audit_reports.batch_acceptance(landed.select(*STAGING_COLUMNS))
    accepted = [r.batch_date for r in verdicts.where("accepted").select("batch_date").collect()]
    rows = landed.where(F.col("batch_date").isin(accepted))
    theirs = rows.where(F.col("batch_date") == F.lit(batch_date)).select("uuid")
    rows = rows.join(theirs, "uuid", "left_semi")
    own = daily.load_dates(landed)
    users, facts = wh.read("dim_users", own), wh.read(daily.FACT, own)
    report = retraction_report(rows, users, facts, batch_date)
    report.write.mode("overwrite").parquet(f"{root}/report")
    if batch_date in accepted:
        wh.write(daily.FACT, facts.limit(0), batch_date + dt.timedelta(days=1))
        others = rows.where(F.col("batch_date") != F.lit(batch_date))
        without = daily.backfill(spark, others, users, wh.read("dim_locations"), wh.read("dim_dates"), wh.read(daily.FACT))
        wh.correct(daily.FACT, "user_uuid", without[daily.FACT].select("user_uuid"), without[daily.FACT])
        wh.correct("dim_users", "user_uuid", theirs.select(F.col("uuid").alias("user_uuid")), without["dim_users"])
        landing.drop_batches(spark, table, [batch_date])
    return spark.read.schema(report.schema).parquet(f"{root}/report")


def retraction_report(rows: DataFrame, users: DataFrame, facts: DataFrame, batch_date: dt.date) -> DataFrame:
    """Which batch gives each user's attributes and fact once ``batch_date`` is gone.

    ``rows`` are the accepted rows of its users; ``users`` and ``facts`` were stored before any of them.
    """
    day = F.col("batch_date")
    other = day != F.lit(batch_date)
    usable = star.has_address() & in_range(parse_day("dob_date"), CALENDAR_START, CALENDAR_END) & in_range(parse_day("registered_date"), CALENDAR_START, CALENDAR_END)
    per_user = rows.groupBy(F.col("uuid").alias("user_uuid")).agg(
        F.max(F.when(other, day)).alias("attributes_from"), F.min(F.when(usable, day)).alias("fact_before"), F.min(F.when(usable & other, day)).alias("fact_after")
    )
    stored = users.select("user_uuid", F.lit(True).alias("stored")).distinct()
    held = facts.select("user_uuid", F.lit(True).alias("held")).distinct()
    later = F.col("attributes_from") > F.lit(batch_date)
    earlier = F.col("attributes_from").isNotNull() | F.col("stored").isNotNull()
    fact = (
        F.when(F.col("held") | (F.col("fact_before") != F.lit(batch_date)), "unchanged").when(F.col("fact_before").isNull(), "none")
        .when(F.col("fact_after").isNull(), "removed").otherwise("replaced")
    )
    return per_user.join(stored, "user_uuid", "left").join(held, "user_uuid", "left").select(
        "user_uuid", F.when(later, "overwritten").when(earlier, "restored").otherwise("removed").alias("user_outcome"), "attributes_from",
        fact.alias("fact_outcome"), F.when(F.col("held").isNull(), F.col("fact_after")).alias("fact_from"),
    )


# The reports above stated as DuckDB SQL.
ERASE_USERS_FROM_RESPONSES_SQL = """
WITH r AS (SELECT DISTINCT lower(trim(user_uuid, ' ')) AS k FROM erasure_requests WHERE trim(user_uuid, ' ') != ''),
b AS (SELECT request_id, body, coalesce(CASE WHEN json_valid(body) THEN json_type(body, '$.results') = 'ARRAY' END, false) AS readable FROM api_responses),
e AS (SELECT request_id, unnest(CAST(json_extract(body, '$.results[*]') AS JSON[])) AS rec FROM b WHERE readable),
n AS (SELECT request_id, count(*) AS total, count(k) AS gone FROM e LEFT JOIN r ON lower(json_extract_string(rec, '$.login.uuid')) = k GROUP BY 1)
SELECT b.request_id, coalesce(gone, 0) AS records_removed, coalesce(total - gone, 0) AS records_left,
  NOT readable AND body IS NOT NULL AND EXISTS (SELECT 1 FROM r WHERE contains(lower(body), k)) AS body_dropped
FROM b LEFT JOIN n USING (request_id)
"""

_TOO_LONG = lambda limits: " OR ".join(f"coalesce(length(rtrim({c}, ' ')) > {n}, false)" for c, n in limits.items())
_REAL_DAY = "coalesce(regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_cast({0} AS DATE) IS NOT NULL, false)"

RECOVER_REJECTED_BATCHES_SQL = f"""
WITH v AS ({audit_reports.BATCH_ACCEPTANCE_REPORT_SQL}),
bad AS ({audit_reports.COORDINATE_CAST_FAILURES_SQL}),
d AS (SELECT DISTINCT l.* FROM landed_users l JOIN v USING (batch_date) WHERE NOT v.accepted),
s AS (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY batch_date, uuid) AS n FROM d) q WHERE n = 1
  AND {" AND ".join(f"trim({c}, ' ') != ''" for c in ("uuid", "first_name", "last_name", "email"))}
  AND username IS NOT NULL AND {_REAL_DAY.format("dob_date")} AND {_REAL_DAY.format("registered_date")}
  AND NOT ({_TOO_LONG(STAGED_LENGTHS)}) AND NOT EXISTS (SELECT 1 FROM bad WHERE bad.batch_date = q.batch_date AND bad.uuid = q.uuid))
SELECT uuid AS user_uuid, username, title, first_name, last_name, gender, email, phone, cell, nationality, batch_date FROM s
WHERE uuid NOT IN (SELECT user_uuid FROM warehouse_users WHERE user_uuid IS NOT NULL)
  AND uuid NOT IN (SELECT uuid FROM landed_users JOIN v USING (batch_date) WHERE v.accepted)
QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY batch_date DESC) = 1
"""

REPAIR_WAREHOUSE_TABLES_SQL = f"""
WITH u AS (SELECT DISTINCT user_uuid FROM warehouse_users WHERE user_uuid IS NOT NULL AND username IS NOT NULL
           AND first_name IS NOT NULL AND last_name IS NOT NULL AND NOT ({_TOO_LONG(USER_LENGTHS)})),
l AS (SELECT location_key, CASE WHEN street_number IS NULL OR street_name IS NULL OR postcode IS NULL THEN location_key
        ELSE min(location_key) OVER (PARTITION BY street_number, street_name, postcode) END AS stays
      FROM warehouse_locations WHERE NOT ({_TOO_LONG(LOCATION_LENGTHS)})),
days AS (SELECT CAST(epoch(d) AS BIGINT) AS k FROM generate_series(TIMESTAMP '2006-01-01', TIMESTAMP '2026-12-31', INTERVAL 1 DAY) t(d))
SELECT registration_id, user_uuid, l.stays AS location_key, dob_date_key, reg_date_key, age_at_registration, current_age, registered_years, created_at
FROM warehouse_registrations f LEFT JOIN l USING (location_key)
WHERE (user_uuid IS NULL OR user_uuid IN (FROM u)) AND (f.location_key IS NULL OR l.stays IS NOT NULL)
  AND (dob_date_key IS NULL OR dob_date_key IN (FROM days)) AND (reg_date_key IS NULL OR reg_date_key IN (FROM days))
QUALIFY user_uuid IS NULL OR row_number() OVER (PARTITION BY user_uuid ORDER BY registration_id) = 1
"""
