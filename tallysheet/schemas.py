"""Explicit schemas of the tables the library reads.

Scans always apply these, so a file with a drifted type fails at the scan
instead of deep inside a plan, and no job pays for schema inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, B, D = T.StringType(), T.IntegerType(), T.LongType(), T.BooleanType(), T.DateType()
TS = T.TimestampNTZType()
HOURS = T.DecimalType(4, 1)


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, typ, True) for name, typ in fields])


ORG_COLUMNS = [
    "branch_id",
    "department_id",
    "user_category_id",
    "employee_category_id",
    "designation_id",
    "section_id",
    "group3_id",
]

WORKERS = _struct(
    ("user_id", S), ("name", S), ("enabled", B),
    *[(c, I) for c in ORG_COLUMNS],
)
JOB_TIME = _struct(
    ("user_id", S), ("work_date", D), ("job_code", S), ("minutes", I), ("entered_at", TS)
)
LEAVES = _struct(("user_id", S), ("from_date", D), ("to_date", D), ("leave_id", S))
PUNCHES = _struct(("user_id", S), ("ts", TS), ("io_type", I), ("processed", B))
JOBS = _struct(("job_id", L), ("job_code", S), ("name", S), ("from_date", D), ("to_date", D))
JOB_RULES = _struct(
    ("job_code", S), ("max_hours", HOURS), ("break_hours", HOURS), ("travel_hours", HOURS),
    ("project_type", S), ("department_id", I),
)
DEDUCTIONS = _struct(
    ("user_id", S), ("user_name", S), ("from_date", D), ("to_date", D),
    ("hours_per_day", HOURS), ("remarks", S), ("department_id", I),
)
ASSIGNMENT_REQUESTS = _struct(
    ("seq", L), ("user_id", S), ("job_code", S), ("from_date", S), ("to_date", S),
    ("created_by", S), ("uploaded_at", TS),
)
LEDGER = _struct(
    ("id", L), ("personnel_no", S), ("work_date", D), ("job_code", S), ("hours", HOURS),
    ("category", S), ("branch_id", I), ("department_id", I), ("user_category_id", I),
    ("synced", B), ("error", B), ("error_text", S), ("created_at", TS),
)
ACKS = _struct(
    ("personnel_no", S), ("trans_date", S), ("job_code", S), ("error", B),
    ("error_text", S), ("run_id", L), ("received_at", TS),
)
PERIODS = _struct(
    ("id", L), ("department_id", I), ("user_category_id", I), ("trigger_at", TS),
    ("from_date", D), ("to_date", D), ("active", B),
)
ORG_UNITS = _struct(("kind", S), ("id", I), ("name", S))
UNIT_CODES = _struct(("kind", S), ("code", S), ("name", S), ("unit_id", I))
ERP_CHANGES = _struct(
    ("seq", L), ("entity", S), ("action", S), ("employee_id", S), ("employee_name", S), ("branch_code", S),
    ("department_code", S), ("position", S), ("employee_category", S), ("employee_status", S), ("start_date", D),
    ("end_date", D), ("new_start_date", D), ("new_end_date", D), ("project_id", S), ("project_name", S),
    ("project_start", D), ("project_end", D), ("department_name", S),
)
CORRECTIONS = _struct(
    ("correction_id", L), ("file_id", L), ("user_id", S), ("attendance_date", S), ("in_time", S), ("out_time", S),
)
TIMESHEET_DOCS = _struct(
    ("doc_id", L),
    ("timesheet", T.ArrayType(_struct(("userid", S), ("attendance_date", S), ("job_code", S), ("job_hours", S)))),
)

TIMESHEET = _struct(
    ("user_id", S), ("work_date", D), ("name", S), ("job_code", S), ("minutes", I),
    ("leave_id", S), *[(c, I) for c in ORG_COLUMNS],
)

# Each worker's latest processed punch, kept in buckets of workers.
LATEST_PUNCHES = _struct(("user_id", S), ("last_ts", TS), ("on_site", B), ("bucket", I))

TABLES: dict[str, T.StructType] = {
    "workers": WORKERS,
    "job_time": JOB_TIME,
    "leaves": LEAVES,
    "punches": PUNCHES,
    "jobs": JOBS,
    "job_rules": JOB_RULES,
    "deductions": DEDUCTIONS,
    "assignment_requests": ASSIGNMENT_REQUESTS,
    "ledger": LEDGER,
    "acks": ACKS,
    "periods": PERIODS,
    "org_units": ORG_UNITS,
    "unit_codes": UNIT_CODES,
    "erp_changes": ERP_CHANGES,
    "corrections": CORRECTIONS,
    "timesheet_docs": TIMESHEET_DOCS,
    "timesheet": TIMESHEET,
}
