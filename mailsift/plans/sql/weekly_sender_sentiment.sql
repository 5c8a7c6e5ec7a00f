WITH w AS (
  SELECT "from", CAST(date_trunc('week', timezone('UTC', ingest_ts)) AS DATE) AS week,
         count(*) AS mails, avg(polarity) AS polarity_mean
  FROM parsed_store WHERE "from" IS NOT NULL GROUP BY 1, 2)
SELECT "from", week, mails, polarity_mean,
       polarity_mean - lag(polarity_mean) OVER (PARTITION BY "from" ORDER BY week) AS change
FROM w
