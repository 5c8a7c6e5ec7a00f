-- Senders ordered newest-first by their newest used row: last minus first mean.
WITH used AS (
  SELECT * FROM parsed_store
  WHERE ingest_ts BETWEEN TIMESTAMPTZ '2022-03-20 06:36:18+00' AND TIMESTAMPTZ '2024-12-15 23:59:14+00'
  ORDER BY ingest_ts DESC, mail_id DESC LIMIT 500),
g AS (
  SELECT "from", avg(polarity) AS pm, avg(subjectivity) AS sm,
         max(ingest_ts) AS t, arg_max(mail_id, (ingest_ts, mail_id)) AS m
  FROM used GROUP BY "from")
SELECT (arg_min(pm, (t, m)) FILTER (WHERE pm IS NOT NULL))
         - (arg_max(pm, (t, m)) FILTER (WHERE pm IS NOT NULL)) AS polarity_diff,
       (arg_min(sm, (t, m)) FILTER (WHERE sm IS NOT NULL))
         - (arg_max(sm, (t, m)) FILTER (WHERE sm IS NOT NULL)) AS subjectivity_diff
FROM g
