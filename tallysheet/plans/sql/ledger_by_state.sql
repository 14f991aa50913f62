-- Sync state of each ledger row.
SELECT id, personnel_no, work_date, hours,
       CASE WHEN synced THEN 'completed' WHEN error THEN 'failed' ELSE 'sendable' END AS state
FROM ledger
