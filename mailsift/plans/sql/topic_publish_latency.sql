WITH s AS (
  SELECT log_ts,
         CASE WHEN json_valid(value) THEN (CASE WHEN json_type(value) = 'OBJECT'
              AND json_type(value, '$."@timestamp"') = 'VARCHAR'
              THEN json_extract_string(value, '$."@timestamp"') END) END AS stamp
  FROM mail_topic),
t AS (
  SELECT log_ts, CASE WHEN regexp_full_match(stamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z')
                      THEN try_strptime(stamp || '+0000', '%Y-%m-%dT%H:%M:%S.%gZ%z') END AS ts
  FROM s)
SELECT CAST(timezone('UTC', log_ts) AS DATE) AS day, count(*) AS records, count(ts) AS stamped,
       avg((epoch_us(log_ts) - epoch_us(ts)) / 1e6) AS delay_mean,
       max((epoch_us(log_ts) - epoch_us(ts)) / 1e6) AS delay_max
FROM t GROUP BY 1
