-- Every split of an address's mails with ten on each side; the strongest, then the earliest, counts.
WITH first_copies AS (
  SELECT * FROM parsed_store
  QUALIFY row_number() OVER (PARTITION BY mail_id ORDER BY ingest_ts, document) = 1),
m AS (
  SELECT mail_id, ingest_ts, polarity,
         lower(trim(CASE WHEN regexp_matches("from", '<[^<>]*>[^<]*$')
                         THEN regexp_extract("from", '<([^<>]*)>[^<]*$', 1) ELSE "from" END)) AS address
  FROM first_copies WHERE polarity IS NOT NULL),
s AS (
  SELECT address, ingest_ts, polarity, count(*) OVER a AS n, var_pop(polarity) OVER a AS spread,
         row_number() OVER o - 1 AS k,
         avg(polarity) OVER (o ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_mean,
         avg(polarity) OVER (o ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS after_mean
  FROM m WHERE contains(address, '@')
  WINDOW a AS (PARTITION BY address), o AS (PARTITION BY address ORDER BY ingest_ts, mail_id)),
t AS (
  SELECT *, CASE WHEN spread < 1e-20 THEN 0
                 ELSE round(k * (n - k) / n * (after_mean - before_mean) ** 2 / spread, 9) END AS strength
  FROM s WHERE k >= 10 AND n - k >= 10)
SELECT address, n AS mails, ingest_ts AS shift_at, before_mean, after_mean, strength, strength >= 12 AS shifted
FROM t QUALIFY row_number() OVER (PARTITION BY address ORDER BY strength DESC, k) = 1
