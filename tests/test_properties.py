"""Randomised checks of the date arithmetic against plain Python."""

import datetime as dt
import random

from starmart.functions import dates


def years_between(a: dt.date, b: dt.date) -> int:
    """Whole calendar years from a to b; the month and day must be reached."""
    if b < a:
        return -years_between(b, a)
    n = b.year - a.year
    if (b.month, b.day) < (a.month, a.day):
        n -= 1
    return n


def test_completed_years_and_day_keys_on_random_dates(spark):
    rnd = random.Random(2024)
    lo, hi = dt.date(1901, 12, 14).toordinal(), dt.date(2038, 1, 19).toordinal()
    pairs = [(dt.date.fromordinal(rnd.randint(lo, hi)), dt.date.fromordinal(rnd.randint(lo, hi))) for _ in range(3000)]
    leap = [dt.date(y, 2, 29) for y in (1904, 2000, 2008, 2024)]
    pairs += [(d, d.replace(year=d.year + k, day=28)) for d in leap for k in (1, 4)]
    pairs += [(d, dt.date(d.year + k, 3, 1)) for d in leap for k in (1, 3)]
    df = spark.createDataFrame(pairs, "a date, b date")
    got = df.select("a", "b", dates.completed_years("a", "b").alias("y"), dates.day_key("a").alias("k")).collect()
    epoch = dt.date(1970, 1, 1)
    for r in got:
        assert r.y == years_between(r.a, r.b), (r.a, r.b)
        assert r.k == (r.a - epoch).days * 86400


def test_staging_checks_match_python_on_random_odd_rows(spark):
    """Random batches of made-up rows with NULLs, blanks, tabs, repeated uuids and odd dates."""
    import re

    from starmart.operators import quality
    from starmart.schema import STAGING_USERS, ddl

    rnd = random.Random(99)
    texts = [None, "", "   ", "\t", " x ", "Jane", "a@b.c"]
    date_texts = [None, "2020-01-01", "2020-13-45", "2020-01-01\n", "2020-1-1", "12:30:00", "1990-02-30"]
    uuids = [None, "", " ", "u1", "U1", "u2", "u3", "u4"]
    names = [n for n, _ in STAGING_USERS]
    rows = []
    for _ in range(600):
        rec = {n: None for n in names}
        rec.update(
            batch_date=dt.date(2026, 6, rnd.randint(1, 5)), uuid=rnd.choice(uuids), first_name=rnd.choice(texts),
            last_name=rnd.choice(texts), email=rnd.choice(texts), dob_date=rnd.choice(date_texts),
            registered_date=rnd.choice(date_texts),
        )
        rows.append(tuple(rec[n] for n in names))
    got = {(r.batch_date, r.check_name): r.violations for r in quality.check_report(spark.createDataFrame(rows, ddl(STAGING_USERS))).collect()}

    def blank(v):
        return v is None or v.strip(" ") == ""

    shape = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}\Z")
    want = {}
    for d in sorted({r[0] for r in rows}):
        batch = [dict(zip(names, r)) for r in rows if r[0] == d]
        counts = {}
        for r in batch:
            counts[r["uuid"]] = counts.get(r["uuid"], 0) + 1
        want[(d, "dq_staging_not_empty")] = 0
        want[(d, "dq_no_null_uuid")] = sum(blank(r["uuid"]) for r in batch)
        want[(d, "dq_no_duplicate_uuid")] = sum(1 for n in counts.values() if n > 1)
        want[(d, "dq_required_fields_present")] = sum(
            blank(r["first_name"]) or blank(r["last_name"]) or blank(r["email"]) for r in batch
        )
        want[(d, "dq_valid_dates")] = sum(
            not (r["dob_date"] and shape.match(r["dob_date"]) and r["registered_date"] and shape.match(r["registered_date"]))
            for r in batch
        )
    assert got == want
