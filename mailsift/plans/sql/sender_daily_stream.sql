SELECT CAST(timezone('UTC', ingest_ts) AS DATE) AS day, "from", count(*) AS mails,
       avg(polarity) AS polarity_mean, avg(subjectivity) AS subjectivity_mean
FROM parsed_store GROUP BY 1, 2
