-- Ledger rows whose personnel number or unit names contain 'wk-000001', ignoring case.
WITH dept AS (SELECT DISTINCT id, name FROM org_units WHERE kind = 'department'),
     cat AS (SELECT DISTINCT id, name FROM org_units WHERE kind = 'user_category')
SELECT l.id, l.personnel_no, l.work_date, d.name AS department_name, l.synced, l.error
FROM ledger l
LEFT JOIN dept d ON d.id = l.department_id
LEFT JOIN cat c ON c.id = l.user_category_id
WHERE contains(lower(l.personnel_no), 'wk-000001')
   OR COALESCE(contains(lower(d.name), 'wk-000001'), false)
   OR COALESCE(contains(lower(c.name), 'wk-000001'), false)
