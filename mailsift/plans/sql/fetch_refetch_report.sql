WITH f AS (SELECT r.*, r.fetched_at > min(r.fetched_at) OVER (PARTITION BY r.mail_id) AS again
           FROM raw_mail r)
SELECT mailbox, CAST(timezone('UTC', fetched_at) AS DATE) AS day, count(*) AS fetches,
       count(DISTINCT mail_id) AS mails, count(DISTINCT mail_id) FILTER (WHERE again) AS refetched
FROM f GROUP BY 1, 2
