-- Units of the five filter dimensions.
SELECT kind, id, name FROM org_units
WHERE kind IN ('department', 'user_category', 'employee_category', 'designation', 'section')
