WITH used AS (
  SELECT * FROM parsed_store
  WHERE ingest_ts BETWEEN TIMESTAMPTZ '2022-03-20 06:36:18+00' AND TIMESTAMPTZ '2024-12-15 23:59:14+00'
  ORDER BY ingest_ts DESC, mail_id DESC LIMIT 500),
by_sender AS (
  SELECT "from", avg(polarity) AS pm, avg(subjectivity) AS sm FROM used GROUP BY "from")
SELECT var_pop(pm) AS polarity_var, var_pop(sm) AS subjectivity_var FROM by_sender
