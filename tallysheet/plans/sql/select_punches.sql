-- Branch 9's distinct processed punches with worker and department names.
SELECT p.user_id, p.ts, p.io_type, w.name, d.name AS department_name
FROM (SELECT DISTINCT user_id, ts, io_type FROM punches WHERE processed) p
JOIN workers w ON w.user_id = p.user_id AND w.branch_id = 9
LEFT JOIN (SELECT DISTINCT id, name FROM org_units WHERE kind = 'department') d ON d.id = w.department_id
