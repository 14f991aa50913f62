"""Master data: validation of rules and deductions, job registration and rule maintenance.

Each validator returns every input row with ``status`` (ok or failed) and
``message`` (the first failed test, null when ok), so a bad row is reported
rather than dropped.  Merges take the current table and a change feed and
return the next table; change feeds carry ``seq`` and the last change of a
key wins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallysheet.functions.exprs import blank, clean_unit_name, job_code_inbound, round_hours
from tallysheet.operators.common import bounded_broadcast, number_rows, unit_names
from tallysheet.policy import DEFAULT_POLICY, Policy

# Project types whose jobs may not bill travel.
NO_TRAVEL_TYPES = ["Bus", "Site"]
# Characters a deduction remark may hold besides ASCII letters, digits and white space.
REMARK_PATTERN = r"^[A-Za-z0-9\s.,!?'\-]*$"
HOUR_FIELDS = ["max_hours", "break_hours", "travel_hours"]


def _status(message: Column) -> list[Column]:
    return [
        F.when(message.isNull(), F.lit("ok")).otherwise(F.lit("failed")).alias("status"),
        message.alias("message"),
    ]


def _within_day(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) < 0) | (F.col(c) > 24)


def job_rule_problem() -> Column:
    """The first failed test of a job rule row, null when it passes."""
    return F.coalesce(
        F.when(blank("job_code"), F.lit("job_code is empty")),
        F.when(blank("project_type"), F.lit("project_type is empty")),
        *[F.when(_within_day(c), F.lit(f"{c} not within 0-24")) for c in HOUR_FIELDS],
        F.when(F.col("project_type").isin(NO_TRAVEL_TYPES) & (F.col("travel_hours") != 0),
               F.lit("travel_hours must be 0 for Bus and Site")),
    )


def validate_job_rules(rules: DataFrame) -> DataFrame:
    """Every rule with its status: code and type present, hours within a day, no travel for Bus and Site."""
    return rules.select("*", *_status(job_rule_problem()))


def deduction_problem() -> Column:
    """The first failed test of a deduction row, null when it passes."""
    return F.coalesce(
        F.when(_within_day("hours_per_day"), F.lit("hours_per_day not within 0-24")),
        F.when(~(F.col("from_date") <= F.col("to_date")), F.lit("from_date after to_date")),
        F.when(F.col("remarks").isNotNull() & ~F.col("remarks").rlike(REMARK_PATTERN),
               F.lit("remarks hold characters other than letters, digits, spaces and .,!?'-")),
    )


def validate_deductions(deductions: DataFrame) -> DataFrame:
    """Every deduction with its status: hours within a day, dates in order, plain remarks."""
    return deductions.select("*", *_status(deduction_problem()))


# Billing rule defaults of a job seeded from the job master.
SEED_RULE = {"max_hours": 24.0, "break_hours": 1.0, "travel_hours": 1.0, "project_type": "Camp"}
# Billing rule defaults of a job registered through the job screen.
REGISTER_RULE = {"max_hours": 11.0, "break_hours": 1.0, "travel_hours": 1.0, "project_type": "Camp"}


def _rule_defaults(values: dict) -> list[Column]:
    return [
        *[F.lit(values[c]).cast("decimal(4,1)").alias(c) for c in HOUR_FIELDS],
        F.lit(values["project_type"]).alias("project_type"),
    ]


def new_job_rules(jobs: DataFrame) -> DataFrame:
    """Default rules of newly registered jobs, which have no department yet."""
    return jobs.select("job_code", *_rule_defaults(REGISTER_RULE), F.lit(None).cast("int").alias("department_id"))


def seed_job_rules(jobs: DataFrame) -> DataFrame:
    """First rules for every job of the master, with the seed defaults."""
    return jobs.select("job_code", "name", *_rule_defaults(SEED_RULE))


def search_text(df: DataFrame, columns: list[str], term: str) -> DataFrame:
    """Rows where any of ``columns`` contains ``term``, ignoring case; nulls never match."""
    needle = F.lit(term.lower())
    hit = F.lit(False)
    for c in columns:
        hit = hit | F.coalesce(F.lower(F.col(c)).contains(needle), F.lit(False))
    return df.where(hit)


def search_rules(rules: DataFrame, org_units: DataFrame, term: str) -> DataFrame:
    """Rules whose code, project type or department name contains ``term``, ignoring case."""
    depts = F.broadcast(unit_names(org_units, "department", "department_id", "department_name"))
    return search_text(rules.join(depts, "department_id", "left"), ["job_code", "project_type", "department_name"], term)


def redate_expired_jobs(jobs: DataFrame, changes: DataFrame, as_of) -> DataFrame:
    """New end dates applied only to jobs whose end is before ``as_of``; ``changed`` says which.

    ``changes`` holds ``job_id`` and ``to_date``; the last by ``seq`` wins.
    """
    last = changes.groupBy("job_id").agg(F.max_by("to_date", "seq").alias("_new_to"))
    expired = F.col("to_date") < F.lit(as_of)
    changed = F.coalesce(expired & F.col("_new_to").isNotNull(), F.lit(False))
    return jobs.join(last, "job_id", "left").select(
        *[c for c in jobs.columns if c != "to_date"],
        F.when(changed, F.col("_new_to")).otherwise(F.col("to_date")).alias("to_date"),
        changed.alias("changed"),
    )


def _last_change(changes: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """The change with the highest ``seq`` per key, all of its columns."""
    return (
        changes.groupBy(*key)
        .agg(F.max_by(F.struct("seq", *columns), "seq").alias("_c"))
        .select(*key, *[F.col(f"_c.{c}").alias(c) for c in ["seq", *columns]])
    )


def upsert_deductions(deductions: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert a deduction change feed by worker; returns ``(next_deductions, outcomes)``.

    Hours are rounded to one place (halves away from zero) and the change is
    validated as by :func:`validate_deductions`; the last valid change of a
    worker wins.  An existing row (exact ``user_id``) takes the change's
    dates, hours and remarks and keeps its stored name and department; a new
    worker is inserted with all the change's fields.  ``change`` is
    ``updated``, ``inserted`` or ``unchanged``.
    """
    fields = ["user_name", "from_date", "to_date", "hours_per_day", "remarks", "department_id"]
    checked = validate_deductions(changes.withColumn("hours_per_day", round_hours("hours_per_day")))
    last = _last_change(checked.where(F.col("status") == "ok"), ["user_id"], fields)
    stored = deductions.select(
        "user_id", F.col("user_name").alias("_stored_name"), F.col("department_id").alias("_stored_dept"),
        F.lit(True).alias("_exists"),
    )
    applied = last.join(stored, "user_id", "left").select(
        "user_id",
        F.coalesce(F.col("_stored_name"), F.col("user_name")).alias("user_name"),
        "from_date", "to_date", "hours_per_day", "remarks",
        F.when(F.col("_exists"), F.col("_stored_dept")).otherwise(F.col("department_id")).alias("department_id"),
        F.when(F.col("_exists"), F.lit("updated")).otherwise(F.lit("inserted")).alias("change"),
    )
    kept = deductions.join(last.select("user_id"), "user_id", "left_anti").withColumn("change", F.lit("unchanged"))
    next_rows = kept.select(*deductions.columns, "change").unionByName(applied.select(*deductions.columns, "change"))
    winners = last.select("user_id", "seq", F.lit(True).alias("_won"))
    outcomes = checked.join(winners, ["user_id", "seq"], "left").select(
        "seq", "user_id",
        F.when(F.col("status") == "failed", F.lit("failed"))
        .when(F.col("_won"), F.lit("ok")).otherwise(F.lit("superseded")).alias("status"),
        "message",
    )
    return next_rows, outcomes


def update_job_rules(rules: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply rule changes to existing rules only; returns ``(next_rules, outcomes)``.

    ``changes`` has ``seq``, ``job_code`` and the three hour fields, which
    are rounded to one place (halves away from zero).  The changed rule keeps
    its project type and department and is validated as a whole; a change for
    a job without a rule fails and inserts nothing.  The last valid change of
    a job wins; ``updated`` marks the rules it changed.
    """
    rounded = changes.select("seq", "job_code", *[round_hours(c).alias(c) for c in HOUR_FIELDS])
    stored = rules.select("job_code", "project_type", F.lit(True).alias("_exists"))
    checked = rounded.join(stored, "job_code", "left").select(
        "seq", "job_code", *HOUR_FIELDS,
        *_status(F.coalesce(
            F.when(F.col("_exists").isNull(), F.lit("no rule for this job")),
            job_rule_problem(),
        )),
    )
    last = _last_change(checked.where(F.col("status") == "ok"), ["job_code"], HOUR_FIELDS)
    new = last.select("job_code", *[F.col(c).alias(f"_new_{c}") for c in HOUR_FIELDS], F.lit(True).alias("_hit"))
    updated = F.coalesce(F.col("_hit"), F.lit(False))
    next_rules = rules.join(new, "job_code", "left").select(
        *[F.when(updated, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in HOUR_FIELDS else F.col(c)
          for c in rules.columns],
        updated.alias("updated"),
    )
    winners = last.select("job_code", "seq", F.lit(True).alias("_won"))
    outcomes = checked.join(winners, ["job_code", "seq"], "left").select(
        "seq", "job_code",
        F.when(F.col("status") == "failed", F.lit("failed"))
        .when(F.col("_won"), F.lit("ok")).otherwise(F.lit("superseded")).alias("status"),
        "message",
    )
    return next_rules, outcomes


def register_jobs(jobs: DataFrame, rules: DataFrame, new: DataFrame, as_of,
                  policy: Policy = DEFAULT_POLICY) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Register new jobs; returns ``(next_jobs, next_rules, outcomes)``.

    Codes take the attendance system's spelling, without leading zeros in part
    four, and names are cleaned (letters, digits, spaces and ``-_.()[]``, at
    most 30 characters).  A code that exists already in either spelling, or
    repeats within the feed, is rejected.  Accepted jobs
    get ids after the highest in code order, start on their given date or
    ``as_of``, end ten years after ``as_of``, and get the default rules.
    """
    as_of = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    conformed = new.select(
        "seq",
        job_code_inbound(F.trim("job_code")).alias("job_code"),
        clean_unit_name(F.col("name"), 30).alias("name"),
        F.coalesce(F.col("from_date"), F.lit(as_of)).alias("from_date"),
        F.add_months(F.lit(as_of), 120).alias("to_date"),
    )
    first = conformed.groupBy("job_code").agg(F.min("seq").alias("_first_seq"))
    known = jobs.select(job_code_inbound("job_code").alias("job_code"), F.lit(True).alias("_exists")).distinct()
    checked = conformed.join(first, "job_code").join(known, "job_code", "left").withColumn(
        "message",
        F.coalesce(
            F.when(blank("job_code"), F.lit("job_code is empty")),
            F.when(blank("name"), F.lit("name is empty")),
            F.when(F.col("_exists"), F.lit("job_code exists")),
            F.when(F.col("seq") != F.col("_first_seq"), F.lit("job_code repeated in the feed")),
        ),
    )
    accepted = checked.where(F.col("message").isNull())
    top = jobs.agg(F.coalesce(F.max("job_id"), F.lit(0)).alias("_top")).first()["_top"]
    numbered = number_rows(accepted, ["job_code"], col="_n")
    added = numbered.select(
        (F.lit(top) + F.col("_n")).alias("job_id"), "job_code", "name", "from_date", "to_date"
    )
    next_jobs = jobs.select(*added.columns).unionByName(added)
    next_rules = rules.unionByName(new_job_rules(added).select(*rules.columns))
    outcomes = checked.select("seq", "job_code", *_status(F.col("message")))
    return next_jobs, next_rules, outcomes


def import_jobs(jobs: DataFrame, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bulk insert jobs with given ids; returns ``(next_jobs, outcomes)``.

    Codes over 15 characters fail, as do ids or codes that are present already
    or that an earlier row of the feed has; names
    keep letters, digits and ``-_.()[]``, 30 of them at most.
    """
    cleaned = rows.select("seq", "job_id", F.trim("job_code").alias("job_code"),
                          clean_unit_name(F.regexp_replace("name", " ", ""), 30).alias("name"), "from_date", "to_date")
    by_id = jobs.select("job_id", F.lit(True).alias("_id_taken"))
    by_code = jobs.select("job_code", F.lit(True).alias("_code_taken"))
    first_id = cleaned.groupBy("job_id").agg(F.min("seq").alias("_id_first"))
    first_code = cleaned.groupBy("job_code").agg(F.min("seq").alias("_code_first"))
    known = cleaned.join(by_id, "job_id", "left").join(by_code, "job_code", "left")
    checked = known.join(first_id, "job_id", "left").join(first_code, "job_code", "left").withColumn(
        "message",
        F.coalesce(
            F.when(blank("job_code"), F.lit("job_code is empty")),
            F.when(F.length("job_code") > 15, F.lit("job_code longer than 15 characters")),
            F.when(F.col("_id_taken"), F.lit("job_id exists")),
            F.when(F.col("_code_taken"), F.lit("job_code exists")),
            F.when(F.col("seq") > F.col("_id_first"), F.lit("job_id repeated in the feed")),
            F.when(F.col("seq") > F.col("_code_first"), F.lit("job_code repeated in the feed")),
        ),
    )
    added = checked.where(F.col("message").isNull()).select(*jobs.columns)
    return jobs.unionByName(added), checked.select("seq", "job_id", "job_code", *_status(F.col("message")))


def amend_jobs(jobs: DataFrame, assignments: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rename or re-date jobs; an earlier end date clips the job's assignments.

    ``changes`` has ``seq``, ``job_code`` and optional ``name``, ``from_date``
    and ``to_date``; the last change of a job wins and null fields keep the
    stored value.  Returns ``(next_jobs, next_assignments)``: assignments of a
    job whose end moved earlier end no later than the new end, and those that
    would then end before they start are dropped.
    """
    last = _last_change(changes, ["job_code"], ["name", "from_date", "to_date"])
    amended = jobs.join(
        last.select("job_code", *[F.col(c).alias(f"_new_{c}") for c in ["name", "from_date", "to_date"]]),
        "job_code", "left",
    )
    next_jobs = amended.select(
        *[F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c) if c in ("name", "from_date", "to_date") else F.col(c)
          for c in jobs.columns]
    )
    ends = next_jobs.select("job_code", F.col("to_date").alias("_job_to"))
    clipped = assignments.join(bounded_broadcast(ends), "job_code", "left").select(
        *[F.when(F.col("_job_to").isNotNull(), F.least(F.col("to_date"), F.col("_job_to"))).otherwise(F.col("to_date"))
          .alias("to_date") if c == "to_date" else F.col(c) for c in assignments.columns]
    ).where(F.col("from_date") <= F.col("to_date"))
    return next_jobs, clipped
