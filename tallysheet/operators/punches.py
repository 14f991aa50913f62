"""Clock punches: selection, IN/OUT pairing and shift durations.

Pairing is first-in first-out per worker and day.  Walking a day's punches
in order, the number of open INs is a running sum of +1 (IN) and -1 (OUT)
that never drops below zero; an OUT arriving when none is open stays alone,
and the k-th OUT that does close something closes the k-th IN.  Both facts
come from window functions over one worker-day, so no per-row Python runs and
no window spans more than one worker's day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallysheet.functions.exprs import hhmm, minute_of_day
from tallysheet.operators.common import spread, unit_names
from tallysheet.policy import DEFAULT_POLICY, Policy

IN, OUT = 0, 1
DAY = ["user_id", "work_date"]
# Most punches of one worker-day walked in a single window task.
DAY_LIMIT = 100_000


def processed_punches(punches: DataFrame) -> DataFrame:
    """Processed punches, one per (worker, direction, time)."""
    key = ["user_id", "io_type", "ts"]
    return spread(punches.where(F.col("processed")).select("user_id", "ts", "io_type"), key).dropDuplicates(key)


def select_punches(punches: DataFrame, workers: DataFrame, org_units: DataFrame, cutoff=None,
                   branch: int = DEFAULT_POLICY.punch_branch, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Processed punches of the workers of ``branch`` (enabled or not), after ``cutoff`` when given.

    Adds the worker's name and department name (null when the department is
    unknown).  Repeats of worker, direction and time are kept once.
    """
    rows = processed_punches(punches)
    if cutoff is not None:
        rows = rows.where(F.col("ts") > F.lit(cutoff))
    staff = workers.where(F.col("branch_id") == branch).select("user_id", "name", "department_id")
    depts = unit_names(org_units, "department", "department_id", "department_name")
    if org_units.count() <= policy.broadcast_row_limit:
        depts = F.broadcast(depts)
    return (
        rows.join(staff, "user_id", "inner")
        .join(depts, "department_id", "left")
        .select("user_id", "ts", "io_type", "name", "department_name")
    )


def _pair_in_one_window(punches: DataFrame) -> DataFrame:
    """The pairing of :func:`pair_punches` with one window over each worker-day."""
    is_in = F.col("io_type") == IN
    step = F.when(is_in, 1).otherwise(-1)
    order = Window.partitionBy(*DAY).orderBy(
        F.date_trunc("minute", "ts"), F.col("io_type").desc(), "ts"
    )
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    walked = (
        punches.withColumn("_step", step)
        .withColumn("_sum", F.sum("_step").over(upto))
        .withColumn("_floor", F.least(F.lit(0), F.coalesce(F.min("_sum").over(before), F.lit(0))))
    )
    open_before = F.col("_sum") - F.col("_step") - F.col("_floor")
    flagged = walked.withColumn("_closes", ~is_in & (open_before > 0))
    ranked = flagged.withColumn(
        "_k",
        F.when(is_in, F.count_if(is_in).over(upto))
        .when(F.col("_closes"), F.count_if(F.col("_closes")).over(upto)),
    )
    return _pairs_of(ranked)


def _pairs_of(ranked: DataFrame) -> DataFrame:
    """Rows of equal ``_k`` become one pair; OUTs that closed nothing stay alone."""
    is_in = F.col("io_type") == IN
    pairs = (
        ranked.where(F.col("_k").isNotNull())
        .groupBy(*DAY, "_k")
        .agg(
            F.max(F.when(is_in, F.col("ts"))).alias("in_ts"),
            F.max(F.when(~is_in, F.col("ts"))).alias("out_ts"),
        )
        .drop("_k")
    )
    lone_outs = ranked.where(~is_in & ~F.col("_closes")).select(
        *DAY, F.lit(None).cast("timestamp_ntz").alias("in_ts"), F.col("ts").alias("out_ts")
    )
    return pairs.select(*DAY, "in_ts", "out_ts").unionByName(lone_outs)

def _pair_in_chunks(punches: DataFrame) -> DataFrame:
    """The same pairing with every window bounded by one second of one direction.

    A worker-day's order (minute, OUT before IN, time) is cut into chunks of
    one minute, one direction and one second, which follow each other in that
    order.  Running sums, minima and counts are taken inside each chunk and
    shifted by the totals of the chunks before it, computed over the small
    table of chunks; the result equals the single-window walk row for row.
    """
    is_in = F.col("io_type") == IN
    chunk = [*DAY, "_m", "_o", "_s"]
    inner = Window.partitionBy(*chunk).orderBy("ts")
    upto = inner.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = inner.rowsBetween(Window.unboundedPreceding, -1)
    earlier_chunks = Window.partitionBy(*DAY).orderBy("_m", "_o", "_s").rowsBetween(Window.unboundedPreceding, -1)

    rows = (
        punches.withColumn("_step", F.when(is_in, 1).otherwise(-1))
        .withColumn("_m", F.date_trunc("minute", "ts"))
        .withColumn("_o", -F.col("io_type"))
        .withColumn("_s", F.second("ts"))
        .withColumn("_ls", F.sum("_step").over(upto))
        .withColumn("_lmin", F.min("_ls").over(before))
    )
    sums = (
        rows.groupBy(*chunk).agg(F.sum("_step").alias("_csum"), F.min("_ls").alias("_cmin"))
        .withColumn("_off", F.coalesce(F.sum("_csum").over(earlier_chunks), F.lit(0)))
    )
    sums = sums.withColumn("_mprev", F.min(F.col("_off") + F.col("_cmin")).over(earlier_chunks))
    walked = rows.join(sums.select(*chunk, "_off", "_mprev"), chunk)
    total = F.col("_off") + F.col("_ls")
    earlier = F.least(F.col("_mprev"), F.col("_off") + F.col("_lmin"))
    floor = F.least(F.lit(0), F.coalesce(earlier, F.lit(0)))
    flagged = walked.withColumn("_closes", ~is_in & ((total - F.col("_step") - floor) > 0))

    counted = (
        flagged.withColumn("_lin", F.count_if(is_in).over(upto))
        .withColumn("_lcl", F.count_if(F.col("_closes")).over(upto))
    )
    offsets = (
        flagged.groupBy(*chunk).agg(F.count_if(is_in).alias("_cin"), F.count_if(F.col("_closes")).alias("_ccl"))
        .select(
            *chunk,
            F.coalesce(F.sum("_cin").over(earlier_chunks), F.lit(0)).alias("_oin"),
            F.coalesce(F.sum("_ccl").over(earlier_chunks), F.lit(0)).alias("_ocl"),
        )
    )
    ranked = counted.join(offsets, chunk).withColumn(
        "_k",
        F.when(is_in, F.col("_oin") + F.col("_lin"))
        .when(F.col("_closes"), F.col("_ocl") + F.col("_lcl")),
    )
    return _pairs_of(ranked)


def pair_punches(punches: DataFrame, day_limit: int = DAY_LIMIT) -> DataFrame:
    """Pair each OUT with the oldest open IN of the same worker and day.

    ``punches`` holds distinct ``(user_id, ts, io_type)`` rows.  Within a day
    the order is minute, then OUT before IN, then time, so an IN and an OUT
    in the same minute never pair.  Returns one row per IN (``out_ts`` null
    when never closed) and per OUT that closed nothing (``in_ts`` null).

    When no worker-day has more than ``day_limit`` punches (one partial
    aggregate tells), each worker-day is walked in one window; otherwise the
    walk is split into bounded chunks (:func:`_pair_in_chunks`), so a hot
    worker-day never becomes one task.
    """
    days = punches.withColumn("work_date", F.to_date("ts"))
    top, rows = days.groupBy(*DAY).agg(F.count(F.lit(1)).alias("_n")).agg(F.max("_n"), F.sum("_n")).first()
    days = spread(days, DAY, rows or 0)
    if top is None or top <= day_limit:
        return _pair_in_one_window(days)
    return _pair_in_chunks(days)


def shift_durations(pairs: DataFrame) -> DataFrame:
    """Add ``duration`` (``HH:mm``) to each pair, carrying night shifts into the next day.

    A closed pair lasts from the IN's minute of day to the OUT's.  An open IN
    that is the last row of its day lasts until the OUT of the worker's next
    row when that row is an unmatched OUT on the following day.  Rows are
    ordered by the time of the punch that opened them.  A day's last row and
    the following day's first row come from one aggregate per worker-day,
    joined back by (worker, day) and by (worker, day before), so no window
    spans a worker's days and no worker-day is sorted in one task.
    """
    opened = F.coalesce(F.col("in_ts"), F.col("out_ts"))
    place = F.struct(opened.alias("opened"), F.col("in_ts").isNotNull().alias("has_in"))
    ends = pairs.groupBy(*DAY).agg(
        F.max(place).alias("_last_place"),
        F.min_by(F.struct(F.col("in_ts").isNull().alias("lone_out"), F.col("out_ts").alias("out_ts")),
                 place).alias("_first"),
    )
    rows = pairs.join(ends.select(*DAY, "_last_place"), DAY).withColumn("_last", place == F.col("_last_place"))
    first_of_day = ends.select(
        "user_id",
        F.date_sub("work_date", 1).alias("work_date"),
        F.col("_first.lone_out").alias("_next_lone_out"),
        F.col("_first.out_ts").alias("_next_out_ts"),
    )
    closed = F.col("in_ts").isNotNull() & F.col("out_ts").isNotNull()
    night = F.col("in_ts").isNotNull() & F.col("out_ts").isNull() & F.col("_last") & F.col("_next_lone_out")
    minutes = (
        F.when(closed, minute_of_day("out_ts") - minute_of_day("in_ts"))
        .when(night, F.lit(1440) - minute_of_day("in_ts") + minute_of_day("_next_out_ts"))
    )
    return rows.join(first_of_day, DAY, "left").select(
        *DAY, "in_ts", "out_ts", hhmm(minutes).alias("duration")
    )


def punch_report(punches: DataFrame, workers: DataFrame, org_units: DataFrame,
                 branch: int = DEFAULT_POLICY.punch_branch, cutoff=None) -> DataFrame:
    """Pairs and durations of the selected punches of one branch."""
    selected = select_punches(punches, workers, org_units, cutoff, branch).select("user_id", "ts", "io_type")
    return shift_durations(pair_punches(selected))


def open_shifts(durations: DataFrame) -> DataFrame:
    """Worker-days whose punches leave a shift open, from :func:`shift_durations` rows.

    ``open_ins`` counts INs that no OUT closed, night shifts excluded;
    ``lone_outs`` counts OUTs that closed nothing, except the first OUT of a
    day that ends the previous day's night shift.  Days with neither are
    left out.  Everything is keyed on (worker, day): the night shift's
    next-day OUT is found by an equi-join on the following date.
    """
    is_open_in = F.col("in_ts").isNotNull() & F.col("out_ts").isNull()
    night_in = is_open_in & F.col("duration").isNotNull()
    nights = (
        durations.where(night_in)
        .select("user_id", F.date_add("work_date", 1).alias("work_date"))
        .distinct()
        .withColumn("_ends_night", F.lit(1))
    )
    per_day = durations.groupBy(*DAY).agg(
        F.count_if(is_open_in & F.col("duration").isNull()).alias("open_ins"),
        F.count_if(F.col("in_ts").isNull()).alias("_outs"),
    )
    return (
        per_day.join(nights, DAY, "left")
        .select(
            *DAY,
            F.col("open_ins").cast("int").alias("open_ins"),
            (F.col("_outs") - F.coalesce(F.col("_ends_night"), F.lit(0))).cast("int").alias("lone_outs"),
        )
        .where((F.col("open_ins") > 0) | (F.col("lone_outs") > 0))
    )
