-- The ledger after its acknowledgements, each flag decided by EXISTS over the matching acks.
WITH a AS (
    SELECT personnel_no, TRY_CAST(substr(trans_date, 1, 10) AS DATE) AS d, job_code,
           error, error_text, received_at
    FROM acks
)
SELECT l.id, l.personnel_no, l.work_date, l.job_code, l.hours,
       l.synced OR EXISTS (SELECT 1 FROM a WHERE a.personnel_no = l.personnel_no AND a.d = l.work_date
                                            AND a.job_code = l.job_code AND NOT a.error) AS synced,
       l.error OR EXISTS (SELECT 1 FROM a WHERE a.personnel_no = l.personnel_no AND a.d = l.work_date
                                           AND a.job_code = l.job_code AND a.error) AS error,
       CASE WHEN EXISTS (SELECT 1 FROM a WHERE a.personnel_no = l.personnel_no AND a.d = l.work_date
                                          AND a.job_code = l.job_code AND a.error)
            THEN (SELECT a.error_text FROM a
                   WHERE a.personnel_no = l.personnel_no AND a.d = l.work_date
                     AND a.job_code = l.job_code AND a.error
                   ORDER BY a.received_at DESC, a.error_text DESC NULLS LAST LIMIT 1)
            ELSE l.error_text END AS error_text
FROM ledger l
