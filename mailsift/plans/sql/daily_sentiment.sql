SELECT CAST(timezone('UTC', ingest_ts) AS DATE) AS day, count(*) AS mails, count(polarity) AS scored,
       avg(polarity) AS polarity_mean, avg(subjectivity) AS subjectivity_mean
FROM parsed_store GROUP BY 1
