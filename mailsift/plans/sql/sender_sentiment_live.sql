-- The stream's final result equals the batch aggregate over every document.
SELECT "from", count(*) AS mails, count(polarity) AS scored,
       avg(polarity) AS polarity_mean, avg(subjectivity) AS subjectivity_mean
FROM parsed_store GROUP BY "from"
