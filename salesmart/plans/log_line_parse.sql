-- Trimmed non-blank log lines with the [time] [job] [LEVEL] prefix split out.
WITH parsed AS (
  SELECT run_id, line_no, text,
    CASE WHEN regexp_matches(text, '^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\] \[([^\]]*)\] \[([^\]]*)\] (.*)$') THEN try_strptime(regexp_extract(text, '^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\] \[([^\]]*)\] \[([^\]]*)\] (.*)$', 1), '%Y-%m-%d %H:%M:%S') END AS logged_at,
    CASE WHEN regexp_matches(text, '^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\] \[([^\]]*)\] \[([^\]]*)\] (.*)$') THEN regexp_extract(text, '^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\] \[([^\]]*)\] \[([^\]]*)\] (.*)$', 2) END AS app,
    CASE WHEN regexp_matches(text, '^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\] \[([^\]]*)\] \[([^\]]*)\] (.*)$') THEN regexp_extract(text, '^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\] \[([^\]]*)\] \[([^\]]*)\] (.*)$', 3) END AS level,
    CASE WHEN regexp_matches(text, '^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\] \[([^\]]*)\] \[([^\]]*)\] (.*)$') THEN regexp_extract(text, '^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\] \[([^\]]*)\] \[([^\]]*)\] (.*)$', 4) ELSE text END AS message
  FROM (SELECT run_id, line_no, regexp_replace(line, '^[ \t]+|[ \t]+$', '', 'g') AS text FROM job_logs)
  WHERE text <> ''
)
SELECT * FROM parsed
