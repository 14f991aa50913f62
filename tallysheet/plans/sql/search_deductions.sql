-- Deductions with "an" in the worker's id or name.
SELECT * FROM deductions WHERE user_id ILIKE '%an%' OR user_name ILIKE '%an%'
