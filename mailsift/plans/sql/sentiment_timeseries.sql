WITH used AS (
  SELECT * FROM parsed_store
  WHERE ingest_ts BETWEEN TIMESTAMPTZ '2022-03-20 06:36:18+00' AND TIMESTAMPTZ '2024-12-15 23:59:14+00'
  ORDER BY ingest_ts DESC, mail_id DESC LIMIT 500)
SELECT sent_ts AS time_sent, polarity, subjectivity FROM used WHERE sent_ts IS NOT NULL
