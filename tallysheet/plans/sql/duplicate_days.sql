-- Rows of worker-days holding two or more ledger rows, with the group size from a correlated count.
SELECT l.id, l.personnel_no, l.work_date, l.job_code, l.hours, l.synced,
       (SELECT count(*) FROM ledger m
         WHERE m.personnel_no = l.personnel_no AND m.work_date = l.work_date) AS n_rows
FROM ledger l
WHERE (SELECT count(*) FROM ledger m
        WHERE m.personnel_no = l.personnel_no AND m.work_date = l.work_date) >= 2
