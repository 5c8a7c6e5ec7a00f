SELECT "from", count(*) AS mails, avg(polarity) AS polarity_mean, avg(subjectivity) AS subjectivity_mean,
       arg_min(summary, (ingest_ts, mail_id)) FILTER (WHERE summary IS NOT NULL) AS summary_last
FROM parsed_store GROUP BY "from"
