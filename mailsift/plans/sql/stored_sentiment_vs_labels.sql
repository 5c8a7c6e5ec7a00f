WITH c AS (SELECT mail_id, polarity_label, count(*) AS n FROM mail_ratings
           WHERE polarity_label IS NOT NULL GROUP BY ALL),
m AS (SELECT mail_id, CASE WHEN count(*) FILTER (WHERE n = top) = 1
                           THEN arg_max(polarity_label, n) END AS label
      FROM (SELECT *, max(n) OVER (PARTITION BY mail_id) AS top FROM c) GROUP BY mail_id),
first AS (SELECT mail_id, arg_min(polarity, (ingest_ts, document)) AS polarity
          FROM parsed_store GROUP BY mail_id)
SELECT CAST(sign(first.polarity) AS INTEGER) AS predicted, CAST(m.label AS INTEGER) AS label,
       count(*) AS mails
FROM m JOIN first USING (mail_id)
WHERE m.label IS NOT NULL AND first.polarity IS NOT NULL
GROUP BY 1, 2
