WITH a AS (
  SELECT *, CASE WHEN contains(addr, '@') THEN addr END AS address
  FROM (SELECT *, lower(trim(CASE WHEN regexp_matches("from", '<[^<>]*>[^<]*$')
                                  THEN regexp_extract("from", '<([^<>]*)>[^<]*$', 1)
                                  ELSE "from" END)) AS addr
        FROM parsed_store))
SELECT address, count(*) AS mails, count(DISTINCT "from") AS spellings,
       avg(polarity) AS polarity_mean, avg(subjectivity) AS subjectivity_mean
FROM a GROUP BY address
