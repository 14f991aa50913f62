-- Well-formed entries of all documents, summed per worker, day and job, less an hour over 6.
WITH e AS (
    SELECT unnest(timesheet) AS x FROM timesheet_docs
), good AS (
    SELECT x.userid AS u, try_strptime(x.attendance_date, '%m/%d/%Y') AS d, string_split(x.job_code, '-') AS j, x.job_code AS code,
           string_split(x.job_hours, ':') AS h
    FROM e
    WHERE x.job_code <> '' AND x.userid <> '' AND regexp_full_match(x.job_hours, '[0-9]+(:[0-5][0-9])?')
      AND regexp_full_match(x.attendance_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
      AND try_strptime(x.attendance_date, '%m/%d/%Y') IS NOT NULL
), hours AS (
    SELECT regexp_replace(u, '([A-Za-z])([0-9])', '\1-\2') AS personnel_no, strftime(d, '%Y-%m-%d') AS trans_date,
           CASE WHEN len(j) > 3 THEN concat_ws('-', j[1], j[2], j[3], '0' || j[4]) ELSE code END AS job_code,
           CAST(h[1] AS INTEGER) + CASE WHEN len(h) = 2 AND CAST(h[2] AS INTEGER) >= 15 THEN 0.5 ELSE 0 END AS hours
    FROM good
)
SELECT personnel_no, trans_date, job_code, CAST(sum(hours) - CASE WHEN sum(hours) > 6 THEN 1 ELSE 0 END AS DECIMAL(10,1)) AS hours,
       'Timesheet' AS category
FROM hours WHERE hours <> 0 GROUP BY personnel_no, trans_date, job_code
