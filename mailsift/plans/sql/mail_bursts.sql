-- Rows of one address less than an hour after the one before belong to its burst.
WITH a AS (
  SELECT mail_id, ingest_ts,
         lower(trim(CASE WHEN regexp_matches("from", '<[^<>]*>[^<]*$')
                         THEN regexp_extract("from", '<([^<>]*)>[^<]*$', 1) ELSE "from" END)) AS address
  FROM parsed_store),
opened AS (
  SELECT *, coalesce(ingest_ts - lag(ingest_ts) OVER w >= INTERVAL 1 HOUR, true)::INT AS opens
  FROM a WHERE contains(address, '@') WINDOW w AS (PARTITION BY address ORDER BY ingest_ts)),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY address ORDER BY ingest_ts) AS burst FROM opened)
SELECT address, min(ingest_ts) AS started_at, max(ingest_ts) AS ended_at, count(DISTINCT mail_id) AS mails
FROM numbered GROUP BY address, burst HAVING count(DISTINCT mail_id) >= 2
