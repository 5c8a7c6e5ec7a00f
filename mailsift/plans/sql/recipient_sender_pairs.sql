SELECT "to", "from", count(*) AS mails, avg(polarity) AS polarity_mean,
       min(ingest_ts) AS first_ingest, max(ingest_ts) AS last_ingest
FROM parsed_store GROUP BY "to", "from"
