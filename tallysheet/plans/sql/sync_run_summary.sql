-- Ack rows, failures and success per send run.
SELECT run_id, count(*) AS n_rows, count(*) FILTER (WHERE error) AS n_failed,
       count(*) FILTER (WHERE error) = 0 AS success
FROM acks
GROUP BY run_id
