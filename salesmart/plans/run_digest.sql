-- Per run: category counts, status from errors and exit code, and the digest in section order.
WITH parsed AS (
  SELECT run_id, line_no, text,
    CASE WHEN regexp_matches(text, '^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\] \[([^\]]*)\] \[([^\]]*)\] (.*)$') THEN try_strptime(regexp_extract(text, '^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\] \[([^\]]*)\] \[([^\]]*)\] (.*)$', 1), '%Y-%m-%d %H:%M:%S') END AS logged_at,
    CASE WHEN regexp_matches(text, '^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\] \[([^\]]*)\] \[([^\]]*)\] (.*)$') THEN regexp_extract(text, '^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\] \[([^\]]*)\] \[([^\]]*)\] (.*)$', 2) END AS app,
    CASE WHEN regexp_matches(text, '^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\] \[([^\]]*)\] \[([^\]]*)\] (.*)$') THEN regexp_extract(text, '^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\] \[([^\]]*)\] \[([^\]]*)\] (.*)$', 3) END AS level,
    CASE WHEN regexp_matches(text, '^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\] \[([^\]]*)\] \[([^\]]*)\] (.*)$') THEN regexp_extract(text, '^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\] \[([^\]]*)\] \[([^\]]*)\] (.*)$', 4) ELSE text END AS message
  FROM (SELECT run_id, line_no, regexp_replace(line, '^[ \t]+|[ \t]+$', '', 'g') AS text FROM job_logs)
  WHERE text <> ''
), classified AS (
  SELECT run_id, line_no, CASE
    WHEN contains(text, '脚本运行的总时长') THEN 'total_time'
    WHEN contains(text, '同步数据没有成功') THEN 'fail'
    WHEN contains(text, '错误信息') OR contains(text, 'ERROR') THEN 'error'
    WHEN contains(text, '需要同步的日期') THEN 'sync_dates'
    WHEN contains(text, '数据同步完成') AND contains(text, '总耗时') AND contains(text, '插入的行数') THEN 'large_table'
    WHEN contains(text, '全量刷新完成') AND contains(text, '总耗时') AND contains(text, '其中') THEN 'full_refresh'
    WHEN (contains(text, '数据同步完成') AND contains(text, '同步的行数'))
      OR (contains(text, '查询用时') AND contains(text, '总查询到的行数')) THEN 'small_table'
  END AS category, text
  FROM parsed
), tails AS (
  SELECT run_id, CAST(row_number() OVER (PARTITION BY run_id ORDER BY line_no) AS INTEGER) AS pos, line_no, text
  FROM (SELECT * FROM parsed QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY line_no DESC) <= 50)
),
runs AS (SELECT run_id, min(job) AS job, max(exit_code) AS exit_code FROM job_logs GROUP BY run_id),
per AS (
  SELECT run_id, count(*) FILTER (WHERE category = 'total_time') AS total_time, count(*) FILTER (WHERE category = 'fail') AS fail, count(*) FILTER (WHERE category = 'error') AS error, count(*) FILTER (WHERE category = 'sync_dates') AS sync_dates, count(*) FILTER (WHERE category = 'large_table') AS large_table, count(*) FILTER (WHERE category = 'full_refresh') AS full_refresh, count(*) FILTER (WHERE category = 'small_table') AS small_table,
         string_agg(text, chr(10) ORDER BY list_position(['total_time', 'fail', 'error', 'sync_dates', 'large_table', 'full_refresh', 'small_table'], category), line_no) AS sections
  FROM classified WHERE category IS NOT NULL GROUP BY run_id
),
tl AS (SELECT run_id, string_agg(text, chr(10) ORDER BY pos) AS tail FROM tails GROUP BY run_id)
SELECT r.run_id, r.job, r.exit_code, coalesce(per.total_time, 0) AS total_time, coalesce(per.fail, 0) AS fail, coalesce(per.error, 0) AS error, coalesce(per.sync_dates, 0) AS sync_dates, coalesce(per.large_table, 0) AS large_table, coalesce(per.full_refresh, 0) AS full_refresh, coalesce(per.small_table, 0) AS small_table,
  CASE WHEN coalesce(per.error, 0) > 0 OR coalesce(per.fail, 0) > 0 THEN 'succeeded_with_errors'
       WHEN r.exit_code = 0 THEN 'succeeded' ELSE 'failed' END AS status,
  coalesce(per.sections, tl.tail) AS digest
FROM runs r LEFT JOIN per USING (run_id) LEFT JOIN tl USING (run_id)
