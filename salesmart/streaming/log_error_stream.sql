-- Per run: all lines, and lines whose parsed level is ERROR or WARNING.
WITH t AS (SELECT run_id, job, regexp_replace(line, '^[ \t]+|[ \t]+$', '', 'g') AS text FROM job_logs),
l AS (SELECT run_id, job, CASE WHEN regexp_matches(text, '^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\] \[([^\]]*)\] \[([^\]]*)\] (.*)$')
      THEN regexp_extract(text, '^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\] \[([^\]]*)\] \[([^\]]*)\] (.*)$', 3) END AS level FROM t)
SELECT run_id, max(job) AS job, count(*) AS lines, count(*) FILTER (WHERE level = 'ERROR') AS errors,
       count(*) FILTER (WHERE level = 'WARNING') AS warnings
FROM l GROUP BY run_id
