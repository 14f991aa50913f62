"""Worker and organisation master data: onboarding, amendments, unit maps, designations and leave changes.

Feeds carry ``seq``; where order matters per key, the last change wins
(``max_by(..., seq)``), and where a change can move its own key (leave
amendments) the changes of one worker are folded in order with Spark's
``aggregate`` over that worker's sorted changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallysheet.functions.exprs import blank, clean_unit_name, clean_worker_name, strip_first_hyphen
from tallysheet.operators.common import ROUND_SIZE, bounded_broadcast, change_rounds, number_rows

# Name given to an uploaded designation whose name is blank.
DEFAULT_DESIGNATION = "Default Designation"
# Length of a worker's short name.
SHORT_NAME_LENGTH = 15
# User categories a new worker may have.
ONBOARD_CATEGORIES = [2, 3]
# Worker fields that an onboarding feed must fill.
REQUIRED = ["user_id", "name", "branch_code", "department_code", "designation_code", "user_category_id"]


def _code_ids(codes: DataFrame, kind: str, code_col: str, id_col: str) -> DataFrame:
    return bounded_broadcast(
        codes.where(F.col("kind") == kind).groupBy(F.col("code").alias(code_col)).agg(F.min("id").alias(id_col))
    )


def _conformed(feed: DataFrame) -> DataFrame:
    """A worker feed with source ids and clean names, null where nothing is left of a name."""
    name = clean_worker_name("name")
    return feed.withColumns({"user_id": strip_first_hyphen("user_id"), "name": F.when(name != "", name)})


def onboard_workers(workers: DataFrame, new: DataFrame, codes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add new workers, translating unit codes to ids; returns ``(added_workers, outcomes)``.

    ``codes`` maps ``(kind, code)`` to unit ids.  A row fails on the first of:
    a required field blank, unknown branch, unknown department, unknown
    designation, a category other than 2 or 3, an id that exists already
    (or repeats in the feed).  Accepted workers are enabled.  Ids lose their
    first hyphen, as personnel numbers have one, and names are cleaned.
    """
    new = _conformed(new)
    first_seq = new.groupBy("user_id").agg(F.min("seq").alias("_first"))
    known = workers.select("user_id", F.lit(True).alias("_exists"))
    joined = (
        new.join(_code_ids(codes, "branch", "branch_code", "branch_id"), "branch_code", "left")
        .join(_code_ids(codes, "department", "department_code", "department_id"), "department_code", "left")
        .join(_code_ids(codes, "designation", "designation_code", "designation_id"), "designation_code", "left")
        .join(known, "user_id", "left")
        .join(first_seq, "user_id", "left")
    )
    message = F.coalesce(
        *[F.when(blank(c) if c != "user_category_id" else F.col(c).isNull(), F.lit(f"{c} is empty")) for c in REQUIRED],
        F.when(F.col("branch_id").isNull(), F.lit("unknown branch")),
        F.when(F.col("department_id").isNull(), F.lit("unknown department")),
        F.when(F.col("designation_id").isNull(), F.lit("unknown designation")),
        F.when(~F.col("user_category_id").isin(ONBOARD_CATEGORIES), F.lit("user category not 2 or 3")),
        F.when(F.col("_exists") | (F.col("seq") != F.col("_first")), F.lit("worker exists")),
    )
    checked = joined.withColumn("message", message)
    added = checked.where(F.col("message").isNull()).select(
        "user_id", "name", F.lit(True).alias("enabled"), "branch_id", "department_id", "user_category_id",
        F.coalesce(F.col("employee_category_id"), F.lit(None).cast("int")).alias("employee_category_id"),
        "designation_id",
        F.coalesce(F.col("section_id"), F.lit(None).cast("int")).alias("section_id"),
        F.lit(None).cast("int").alias("group3_id"),
    )
    outcomes = checked.select(
        "seq", "user_id",
        F.when(F.col("message").isNull(), F.lit("ok")).otherwise(F.lit("failed")).alias("status"),
        "message",
    )
    return added, outcomes


def amend_workers(workers: DataFrame, changes: DataFrame, fields: list[str]) -> DataFrame:
    """Patch worker ``fields`` from a change feed in ``seq`` order; adds ``short_name``.

    Each field takes its last non-null value by ``seq``.  ``status`` ``"0"``
    in the last change deactivates a worker; any other value, or none,
    activates.  Workers without changes keep ``enabled`` as stored.  Ids and
    names of the feed are conformed as for new workers; a name without letters changes nothing.
    """
    changes = _conformed(changes)
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("seq"))).alias(f"_new_{c}") for c in fields]
    last = changes.groupBy("user_id").agg(*aggs, F.max_by("status", "seq").alias("_status"), F.lit(True).alias("_changed"))
    joined = workers.join(last, "user_id", "left")
    patched = [F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c) if c in fields else F.col(c)
               for c in workers.columns if c != "enabled"]
    enabled = F.when(F.col("_changed"), F.coalesce(F.col("_status"), F.lit("")) != F.lit("0")).otherwise(F.col("enabled"))
    out = joined.select(*patched, enabled.alias("enabled"), F.coalesce(F.col("_changed"), F.lit(False)).alias("changed"))
    return out.withColumn("short_name", F.substring("name", 1, SHORT_NAME_LENGTH))


def sync_org_units(org_units: DataFrame, used: DataFrame, changes: DataFrame) -> DataFrame:
    """Seed missing branch and department units, then add or rename units from ``changes``.

    ``used`` has ``(kind, id)`` of units the source uses; a used unit without
    a row is seeded with the name ``<kind> <id>``.  ``changes`` has ``seq``,
    ``kind``, ``id``, ``name`` and ``code``; the last change of a unit wins,
    renaming it or adding it.  ``source_code`` carries the change's code;
    ``change`` says ``seeded``, ``added``, ``renamed`` or ``unchanged``.
    """
    units = org_units.groupBy("kind", "id").agg(F.min("name").alias("name"))
    seeded = (
        used.where(F.col("kind").isin("branch", "department")).distinct()
        .join(units, ["kind", "id"], "left_anti")
        .select("kind", "id", F.concat_ws(" ", "kind", F.col("id").cast("string")).alias("name"),
                F.lit("seeded").alias("change"))
    )
    base = units.withColumn("change", F.lit("unchanged")).unionByName(seeded)
    last = changes.groupBy("kind", "id").agg(F.max_by(F.struct("name", "code"), "seq").alias("_c"))
    merged = base.join(last, ["kind", "id"], "full_outer")
    return merged.select(
        "kind", "id",
        F.coalesce(F.col("_c.name"), F.col("name")).alias("name"),
        F.col("_c.code").alias("source_code"),
        F.when(F.col("change").isNull(), F.lit("added"))
        .when(F.col("_c").isNotNull() & (F.col("_c.name") != F.col("name")), F.lit("renamed"))
        .otherwise(F.col("change")).alias("change"),
    )


def clean_designation(name) -> Column:
    """Designation names, cleaned as unit names and cut to 45 characters; a blank one gets the default name."""
    cleaned = clean_unit_name(name, 45)
    return F.when(blank(cleaned), F.lit(DEFAULT_DESIGNATION)).otherwise(cleaned)


def resolve_designations(designations: DataFrame, uploaded: DataFrame) -> DataFrame:
    """Ids for uploaded designation names: an equal existing name's id, else new ids after the highest.

    Names compare after cleaning, ignoring case.  New names are numbered in
    name order, so the result does not depend on upload order.  Returns one
    row per upload row with ``designation_id`` and ``is_new``.
    """
    names = uploaded.withColumn("designation", clean_designation(F.col("name")))
    key = F.lower("designation")
    existing = designations.groupBy(F.lower(clean_designation(F.col("name"))).alias("_key")).agg(F.min("id").alias("_id"))
    top = designations.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    fresh = (
        names.select(key.alias("_key")).distinct()
        .join(existing, "_key", "left_anti")
    )
    numbered = number_rows(fresh, ["_key"], col="_n").select("_key", (F.lit(top) + F.col("_n")).alias("_new_id"))
    return (
        names.withColumn("_key", key)
        .join(existing, "_key", "left")
        .join(numbered, "_key", "left")
        .select(
            *uploaded.columns, "designation",
            F.coalesce(F.col("_id"), F.col("_new_id")).cast("int").alias("designation_id"),
            F.col("_id").isNull().alias("is_new"),
        )
    )


def link_positions(links: DataFrame, designations: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Link positions to designations; returns ``(next_links, outcomes)``.

    A request fails first when its position is already linked (or requested
    earlier in the same feed), then when its designation id is unknown.
    """
    linked = links.select("position", F.lit(True).alias("_linked"))
    ids = designations.select(F.col("id").alias("designation_id"), F.lit(True).alias("_known")).distinct()
    first = requests.groupBy("position").agg(F.min("seq").alias("_first"))
    checked = (
        requests.join(linked, "position", "left").join(bounded_broadcast(ids), "designation_id", "left").join(first, "position")
        .withColumn("message", F.coalesce(
            F.when(F.col("_linked") | (F.col("seq") != F.col("_first")), F.lit("position already linked")),
            F.when(F.col("_known").isNull(), F.lit("unknown designation id")),
        ))
    )
    added = checked.where(F.col("message").isNull()).select(*links.columns)
    outcomes = checked.select(
        "seq", "position", "designation_id",
        F.when(F.col("message").isNull(), F.lit("ok")).otherwise(F.lit("failed")).alias("status"), "message",
    )
    return links.unionByName(added), outcomes


def designation_listing(links: DataFrame, designations: DataFrame, name=None, position=None,
                        designation_id=None) -> DataFrame:
    """Position-to-designation mappings, filtered by name (contains, any case), position or id, by position."""
    named = links.join(
        designations.select(F.col("id").alias("designation_id"), F.col("name").alias("designation_name")),
        "designation_id", "left",
    )
    cond = F.lit(True)
    if name:
        cond = cond & F.coalesce(F.lower("designation_name").contains(name.lower()), F.lit(False))
    if position:
        cond = cond & (F.col("position") == position)
    if designation_id is not None:
        cond = cond & (F.col("designation_id") == designation_id)
    return named.where(cond).orderBy("position", "designation_id")


LEAVE = "struct<from_date:date,to_date:date,leave_id:string>"


def _leave_step(state: Column, change: Column) -> Column:
    """One leave change applied to one worker's leave array (the fold step)."""
    def same_start(x):
        return x["from_date"] == change["key_date"]

    others = F.filter(state, lambda x: ~same_start(x))
    found = F.exists(state, same_start)
    amended = F.transform(
        F.filter(state, same_start),
        lambda x: F.struct(
            F.coalesce(change["from_date"], x["from_date"]).alias("from_date"),
            F.coalesce(change["to_date"], x["to_date"]).alias("to_date"),
            x["leave_id"].alias("leave_id"),
        ),
    )
    added = F.array(F.struct(change["from_date"].alias("from_date"), change["to_date"].alias("to_date"),
                             F.lit("L").alias("leave_id")))
    return (
        F.when(change["op"] == "add", F.concat(state, added))
        .when((change["op"] == "amend") & found, F.concat(others, amended))
        .when((change["op"] == "cancel") & found, others)
        .otherwise(state)
    )


def _leave_round(leaves: DataFrame, changes: DataFrame) -> DataFrame:
    """One fold of ``changes`` over ``leaves``: each worker's changes in ``seq`` order."""
    per_worker = changes.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("seq", "op", "key_date", "from_date", "to_date"))).alias("_changes")
    )
    held = leaves.groupBy("user_id").agg(F.collect_list(F.struct("from_date", "to_date", "leave_id")).alias("_held"))
    empty = F.array().cast(f"array<{LEAVE}>")
    start = per_worker.join(held, "user_id", "left").withColumn("_state", F.coalesce(F.col("_held"), empty))
    folded = start.select("user_id", F.inline(F.aggregate("_changes", F.col("_state"), _leave_step)))
    untouched = leaves.join(per_worker.select("user_id"), "user_id", "left_anti")
    return untouched.select("user_id", "from_date", "to_date", "leave_id").unionByName(folded)


def apply_leave_changes(leaves: DataFrame, changes: DataFrame, round_size: int = ROUND_SIZE) -> DataFrame:
    """Apply a leave change feed in ``seq`` order per worker; returns the next leaves.

    ``changes`` has ``seq``, ``user_id``, ``op`` (add, amend or cancel),
    ``key_date`` (the start date that finds the leave to amend or cancel),
    and new ``from_date`` and ``to_date``.  Adds get code ``L``; an amend
    changes the dates of the leaves starting on ``key_date`` (null dates
    keep theirs), so a later change can find it by its new start; a cancel
    removes them.  Workers without changes keep their rows untouched.  A
    worker's changes are folded in rounds of at most ``round_size``
    (:func:`change_rounds`), so a long history never becomes one huge row.
    """
    staged, n_rounds = change_rounds(changes, ["user_id"], "seq", round_size)
    if n_rounds <= 1:
        return _leave_round(leaves, changes)
    state = leaves.select("user_id", "from_date", "to_date", "leave_id")
    for r in range(n_rounds):
        step = staged.where(F.col("_round") == r).drop("_round")
        state = _leave_round(state, step).checkpoint(eager=True)
    return state
