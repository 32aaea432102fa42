-- Log lines bucketed by the first matching replication keyword rule.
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
)
SELECT * FROM classified WHERE category IS NOT NULL
