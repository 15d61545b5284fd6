SELECT job, extract_id,
       max(started_at) FILTER (WHERE outcome = 'succeeded') AS run_ts,
       count(*) FILTER (WHERE outcome = 'failed') AS failed_attempts
FROM run_log
GROUP BY job, extract_id
HAVING count(*) FILTER (WHERE outcome = 'succeeded') > 0
