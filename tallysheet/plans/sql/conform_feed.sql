-- Job time in the ERP's spelling: personnel number, four-part codes with a zero, ISO dates.
SELECT CASE WHEN regexp_matches(user_id, '[0-9]')
            THEN regexp_replace(user_id, '^([^0-9]*)([0-9])', '\1-\2') ELSE user_id END AS personnel_no,
       CASE WHEN len(string_split(job_code, '-')) >= 4
            THEN concat_ws('-', string_split(job_code, '-')[1], string_split(job_code, '-')[2],
                           string_split(job_code, '-')[3], '0' || string_split(job_code, '-')[4])
            ELSE job_code END AS job_code,
       strftime(work_date, '%Y-%m-%d') AS trans_date, minutes
FROM job_time
