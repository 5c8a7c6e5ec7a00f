SELECT "to", count(*) AS mails, avg(polarity) AS polarity_mean, avg(subjectivity) AS subjectivity_mean
FROM parsed_store GROUP BY "to"
