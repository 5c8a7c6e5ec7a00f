-- Last 6 hours before the newest document, newest 500, sent day first.
WITH used AS (
  SELECT * FROM parsed_store
  WHERE ingest_ts BETWEEN (SELECT max(ingest_ts) FROM summary_docs) - INTERVAL 6 HOUR
                      AND (SELECT max(ingest_ts) FROM summary_docs)
  ORDER BY ingest_ts DESC, mail_id DESC LIMIT 500),
shaped AS (
  SELECT *, CASE WHEN sent_ts IS NOT NULL THEN try_strptime(
              regexp_extract(time_sent, '(\d{1,2} [A-Za-z]{3} \d{4}) (\d{1,2}:\d{1,2}:\d{1,2}) ([+-]\d{4})', 1)
              || ' ' ||
              regexp_extract(time_sent, '(\d{1,2} [A-Za-z]{3} \d{4}) (\d{1,2}:\d{1,2}:\d{1,2}) ([+-]\d{4})', 3),
              '%d %b %Y %z') END AS sent_day
  FROM used)
SELECT CAST(row_number() OVER (ORDER BY sent_day DESC NULLS LAST, "to" ASC NULLS LAST,
                               ingest_ts DESC, mail_id DESC) AS INTEGER) AS position,
       summary, "to", "from", message, sent_day AS time_sent, polarity, subjectivity
FROM shaped
