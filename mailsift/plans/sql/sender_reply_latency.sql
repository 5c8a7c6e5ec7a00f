WITH mails AS (SELECT DISTINCT ON (mail_id) * FROM mail_headers),
written AS (SELECT mail_id, sent_at, "from" AS f, unnest("to") AS t FROM mails),
found AS (
    SELECT DISTINCT mail_id, sent_at,
           lower(trim(CASE WHEN regexp_matches(f, '<[^>]*>') THEN regexp_extract(f, '(?s)^.*<([^>]*)>', 1) ELSE f END,
                      E' \t\r\n')) AS f,
           lower(trim(CASE WHEN regexp_matches(t, '<[^>]*>') THEN regexp_extract(t, '(?s)^.*<([^>]*)>', 1) ELSE t END,
                      E' \t\r\n')) AS t
    FROM written),
flows AS (SELECT * FROM found WHERE f LIKE '%@%' AND t LIKE '%@%' AND f <> t),
answered AS (
    SELECT m.mail_id, m.f, m.t, epoch_us(min(r.sent_at)) / 1e6 - epoch_us(any_value(m.sent_at)) / 1e6 AS latency
    FROM flows m LEFT JOIN flows r ON r.f = m.t AND r.t = m.f AND r.sent_at > m.sent_at
    GROUP BY m.mail_id, m.f, m.t)
SELECT f AS from_address, t AS to_address, count(*) AS mails, count(latency) AS replied,
       avg(latency) AS latency_mean, min(latency) AS latency_min, max(latency) AS latency_max
FROM answered GROUP BY f, t
