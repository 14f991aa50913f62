-- Settings inner-joined to department and user category names.
SELECT p.id, d.name AS department_name, c.name AS user_category_name, p.trigger_at, p.from_date, p.to_date, p.active
FROM periods p
JOIN (SELECT DISTINCT id, name FROM org_units WHERE kind = 'department') d ON d.id = p.department_id
JOIN (SELECT DISTINCT id, name FROM org_units WHERE kind = 'user_category') c ON c.id = p.user_category_id
