-- Rules containing 'erp-24' in code, type or department name.
SELECT r.job_code, r.project_type, r.max_hours
FROM job_rules r
LEFT JOIN (SELECT DISTINCT id, name FROM org_units WHERE kind = 'department') d ON d.id = r.department_id
WHERE COALESCE(strpos(lower(r.job_code), 'erp-24') > 0, false)
   OR COALESCE(strpos(lower(r.project_type), 'erp-24') > 0, false)
   OR COALESCE(strpos(lower(d.name), 'erp-24') > 0, false)
