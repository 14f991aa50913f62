-- Seed rules for every job.
SELECT job_code, name, CAST(24.0 AS DECIMAL(4,1)) AS max_hours, CAST(1.0 AS DECIMAL(4,1)) AS break_hours,
       CAST(1.0 AS DECIMAL(4,1)) AS travel_hours, 'Camp' AS project_type
FROM jobs
