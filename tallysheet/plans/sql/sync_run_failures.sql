-- Failed ack rows with their run's failure count.
SELECT a.run_id, a.personnel_no, a.trans_date, a.job_code, a.error_text,
       (SELECT count(*) FROM acks b WHERE b.run_id = a.run_id AND b.error) AS n_failed
FROM acks a
WHERE a.error
