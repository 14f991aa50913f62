-- Every ledger row except the unsynced ones billed under one hour.
SELECT id, personnel_no, work_date, job_code, hours, synced, error
FROM ledger
WHERE NOT (NOT synced AND hours < 1.0)
