"""Job assignments: validation and checks of uploaded requests, and the interval overlay.

A worker's assignments never overlap.  Requests are applied in ``seq`` order
per worker: a request already covered by a row of the same job changes
nothing; otherwise it cuts what it overlaps and adds its own row.  The order
matters only within one worker, so each worker's accepted requests are
folded with Spark's ``aggregate`` higher-order function over an array sorted
by ``seq``; workers are spread over tasks by the shuffle on ``user_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallysheet.functions.exprs import blank
from tallysheet.operators.common import ROUND_SIZE, bounded_broadcast, change_rounds, unit_names
from tallysheet.policy import DEFAULT_POLICY, Policy

REQUEST_TIME = "yyyy-MM-dd HH:mm:ss.SSS"
REQUEST_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}$"
INTERVAL = ["job_code", "from_date", "to_date"]


def trimmed_text(c: str) -> Column:
    """The text without white space at its ends: spaces, tabs and line breaks."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _request_date(text: Column) -> tuple[Column, Column]:
    """``(date, problem)`` of one request time: null date and a reason when it is not well formed."""
    ts = F.try_to_timestamp(text, F.lit(REQUEST_TIME))
    shaped = text.rlike(REQUEST_SHAPE)
    year = F.year(ts)
    problem = (
        F.when(~shaped, F.lit("not yyyy-MM-dd HH:mm:ss.SSS"))
        .when(ts.isNull(), F.lit("not a real date"))
        .when((year < 1900) | (year > 2099), F.lit("year outside 1900-2099"))
    )
    return F.when(problem.isNull(), F.to_date(ts)), problem


def validate_assignments(requests: DataFrame) -> DataFrame:
    """Every request with trimmed text, parsed dates, ``status`` and ``message``.

    A request is ok when user id, job code and both dates are non-empty after
    trimming and both dates are well formed (see :func:`_request_date`).
    """
    trimmed = requests.select(
        "seq", *[trimmed_text(c).alias(c) for c in ["user_id", "job_code", "from_date", "to_date"]],
        "created_by", "uploaded_at",
    )
    from_day, from_problem = _request_date(F.col("from_date"))
    to_day, to_problem = _request_date(F.col("to_date"))
    missing = [F.when(blank(c), F.lit(f"{c} is empty")) for c in ["user_id", "job_code", "from_date", "to_date"]]
    message = F.coalesce(
        *missing,
        F.concat(F.lit("from_date "), from_problem),
        F.concat(F.lit("to_date "), to_problem),
    )
    return trimmed.select(
        "seq", "user_id", "job_code",
        F.when(message.isNull(), from_day).alias("from_date"),
        F.when(message.isNull(), to_day).alias("to_date"),
        F.when(message.isNull(), F.lit("ok")).otherwise(F.lit("failed")).alias("status"),
        message.alias("message"),
        "created_by", "uploaded_at",
    )


def check_assignments(valid: DataFrame, workers: DataFrame, jobs: DataFrame,
                      policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The ok rows of :func:`validate_assignments` with the first failing check as ``reason``.

    Checks, in order: from after to, unknown worker, unknown job, and the
    job's dates not covering the request.  The job master is small and
    broadcast behind a size check; workers are matched by a shuffle join on
    the id.
    """
    known = workers.select("user_id").distinct().withColumn("_worker", F.lit(True))
    job_dates = jobs.select(
        "job_code", F.col("from_date").alias("_job_from"), F.col("to_date").alias("_job_to"),
        F.lit(True).alias("_job"),
    )
    if jobs.count() <= policy.broadcast_row_limit:
        job_dates = F.broadcast(job_dates)
    reason = (
        F.when(F.col("from_date") > F.col("to_date"), F.lit("from_after_to"))
        .when(F.col("_worker").isNull(), F.lit("unknown_worker"))
        .when(F.col("_job").isNull(), F.lit("unknown_job"))
        .when((F.col("_job_from") > F.col("from_date")) | (F.col("_job_to") < F.col("to_date")), F.lit("outside_job"))
    )
    return (
        valid.where(F.col("status") == "ok")
        .join(known, "user_id", "left")
        .join(job_dates, "job_code", "left")
        .withColumn("reason", reason)
        .withColumn("status", F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("failed")))
        .drop("_worker", "_job", "_job_from", "_job_to")
    )


def _apply(state: Column, req: Column) -> Column:
    """One request laid over one worker's interval array (the fold step)."""
    covered = F.exists(
        state,
        lambda x: (x["job_code"] == req["job_code"]) & (x["from_date"] <= req["from_date"])
        & (req["to_date"] <= x["to_date"]),
    )

    def pieces(x):
        left = F.struct(x["job_code"].alias("job_code"), x["from_date"].alias("from_date"),
                        F.least(x["to_date"], F.date_sub(req["from_date"], 1)).alias("to_date"))
        right = F.struct(x["job_code"].alias("job_code"),
                         F.greatest(x["from_date"], F.date_add(req["to_date"], 1)).alias("from_date"),
                         x["to_date"].alias("to_date"))
        return F.filter(F.array(left, right), lambda y: y["from_date"] <= y["to_date"])

    cut = F.flatten(F.transform(state, pieces))
    added = F.array(F.struct(*[req[c].alias(c) for c in INTERVAL]))
    return F.when(covered, state).otherwise(F.concat(cut, added))


def _overlay_round(accepted: DataFrame, current: DataFrame | None) -> DataFrame:
    """One fold of ``accepted`` over ``current``: each worker's requests in ``seq`` order."""
    interval = F.struct(*[F.col(c) for c in INTERVAL])
    reqs = accepted.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("seq", *INTERVAL))).alias("_reqs")
    )
    empty = F.array().cast("array<struct<job_code:string,from_date:date,to_date:date>>")
    if current is None:
        start = reqs.withColumn("_state", empty)
        untouched = None
    else:
        held = current.groupBy("user_id").agg(F.collect_list(interval).alias("_held"))
        start = reqs.join(held, "user_id", "left").withColumn("_state", F.coalesce(F.col("_held"), empty))
        untouched = current.join(reqs.select("user_id"), "user_id", "left_anti").select("user_id", *INTERVAL)
    folded = start.select(
        "user_id", F.inline(F.aggregate("_reqs", F.col("_state"), _apply))
    )
    return folded if untouched is None else folded.unionByName(untouched)


def overlay_assignments(accepted: DataFrame, current: DataFrame | None = None,
                        round_size: int = ROUND_SIZE) -> DataFrame:
    """Lay ``accepted`` requests (``seq``, ``user_id``, job and dates) over ``current`` assignments.

    Returns the final intervals, one row each.  Workers without requests keep
    their rows untouched and are not shuffled with the requests' fold.  A
    worker's requests are folded in rounds of at most ``round_size``
    (:func:`change_rounds`), each round over the intervals the previous one
    left, so a worker with a very long history never becomes one huge row;
    the intervals themselves never overlap, so they are bounded by the
    worker's calendar.
    """
    staged, n_rounds = change_rounds(accepted, ["user_id"], "seq", round_size)
    if n_rounds <= 1:
        return _overlay_round(accepted, current)
    state = current
    for r in range(n_rounds):
        step = staged.where(F.col("_round") == r).drop("_round")
        state = _overlay_round(step, state).checkpoint(eager=True)
    return state


def active_assignments(assignments: DataFrame, day, inclusive: bool = False) -> DataFrame:
    """Assignments in force on ``day``: strictly inside both ends, as the assignment screen looks them up.

    ``inclusive=True`` also counts an assignment's first and last day.
    """
    d = F.lit(day)
    if inclusive:
        return assignments.where(F.col("from_date") <= d).where(d <= F.col("to_date"))
    return assignments.where((F.col("from_date") < d) & (d < F.col("to_date")))


def job_roster(assignments: DataFrame, workers: DataFrame, job_code: str) -> DataFrame:
    """Every assignment to ``job_code`` with the worker's name."""
    return assignments.where(F.col("job_code") == job_code).join(
        workers.select("user_id", "name"), "user_id"
    )


def unassigned_bookings(job_time: DataFrame, assignments: DataFrame, workers: DataFrame) -> DataFrame:
    """Minutes per worker, day and job booked to a job that the worker wasn't assigned to that day.

    A worker's assignments never overlap, so the one that began last is the
    only one that can cover a day.  One walk over each worker's assignments and
    booked days in order finds it, without a row for each assigned day.
    ``assigned_job`` is the job of the covering assignment, if any.
    """
    booked = job_time.where("job_code is not null").groupBy("user_id", "work_date", "job_code").agg(F.coalesce(F.sum("minutes"), F.lit(0)).alias("minutes"))
    booked = booked.join(workers.select("user_id"), "user_id", "left_semi")
    began = assignments.select("user_id", F.col("from_date").alias("work_date"), F.struct("job_code", "to_date").alias("begun"))
    walk = Window.partitionBy("user_id").orderBy("work_date", F.col("begun").isNull())
    latest = F.last("begun", ignorenulls=True).over(walk)
    covered = booked.unionByName(began, allowMissingColumns=True).withColumn("latest", latest).where("begun is null")
    assigned = F.when(F.col("latest.to_date") >= F.col("work_date"), F.col("latest.job_code"))
    return covered.select("user_id", "work_date", "job_code", "minutes", assigned.alias("assigned_job")).where("not job_code <=> assigned_job")


def assignment_history(history: DataFrame, created_by=None, start=None, end=None) -> DataFrame:
    """History rows by uploader and with the requested interval inside ``[start, end]``."""
    cond = F.lit(True)
    if created_by:
        cond = cond & (F.col("created_by") == created_by)
    if start is not None:
        cond = cond & (F.col("from_date") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("to_date") <= F.lit(end))
    return history.where(cond & F.col("from_date").isNotNull() & F.col("to_date").isNotNull())


def with_departments(history: DataFrame, workers: DataFrame, org_units: DataFrame) -> DataFrame:
    """History rows with the name of the worker's department, null where either is unknown."""
    names = bounded_broadcast(unit_names(org_units, "department", "department_id", "department_name"))
    staff = workers.select("user_id", "department_id").join(names, "department_id").select("user_id", "department_name")
    return history.join(staff, "user_id", "left")
