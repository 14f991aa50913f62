-- Unsynced ledger rows billed below the cap of their job's rule.
SELECT l.id, l.personnel_no, l.work_date, l.job_code, l.hours, r.max_hours, l.error
FROM ledger l
JOIN job_rules r ON r.job_code = l.job_code
WHERE NOT l.synced AND r.max_hours IS NOT NULL AND l.hours < r.max_hours
