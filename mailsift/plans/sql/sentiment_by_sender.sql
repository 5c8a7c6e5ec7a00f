-- Newest 500 documents of the saved ingest range, then per raw sender.
WITH used AS (
  SELECT * FROM parsed_store
  WHERE ingest_ts BETWEEN TIMESTAMPTZ '2022-03-20 06:36:18+00' AND TIMESTAMPTZ '2024-12-15 23:59:14+00'
  ORDER BY ingest_ts DESC, mail_id DESC LIMIT 500)
SELECT "from", avg(polarity) AS polarity_mean, avg(subjectivity) AS subjectivity_mean,
       arg_min(summary, (ingest_ts, mail_id)) FILTER (WHERE summary IS NOT NULL) AS summary_last
FROM used GROUP BY "from"
