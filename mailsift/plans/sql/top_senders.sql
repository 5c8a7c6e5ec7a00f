WITH c AS (SELECT "from", count(*) AS mails FROM parsed_store WHERE "from" IS NOT NULL GROUP BY "from")
SELECT CAST(row_number() OVER (ORDER BY mails DESC, "from" ASC) AS INTEGER) AS position,
       "from", mails, mails / (SELECT count(*) FROM summary_docs) AS share
FROM c ORDER BY position LIMIT 20
