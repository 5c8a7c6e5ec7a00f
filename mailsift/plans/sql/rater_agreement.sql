WITH r AS (SELECT * FROM mail_ratings WHERE polarity_label IS NOT NULL),
per AS (SELECT mail_id, count(*) AS ratings, count(DISTINCT rater) AS raters,
               count(DISTINCT polarity_label) AS labels FROM r GROUP BY mail_id),
c AS (SELECT mail_id, polarity_label, count(*) AS n FROM r GROUP BY ALL),
m AS (SELECT mail_id, CASE WHEN count(*) FILTER (WHERE n = top) = 1
                           THEN arg_max(polarity_label, n) END AS majority_label
      FROM (SELECT *, max(n) OVER (PARTITION BY mail_id) AS top FROM c) GROUP BY mail_id)
SELECT mail_id, ratings, raters, labels, CAST(majority_label AS INTEGER) AS majority_label
FROM per JOIN m USING (mail_id) WHERE ratings >= 2
