WITH RECURSIVE mails AS (
    SELECT mail_id, min(sent_at) AS sent_at, min(reply_to) AS reply_to FROM mail_headers GROUP BY mail_id),
edges AS (SELECT mail_id AS a, reply_to AS b FROM mails WHERE reply_to IS NOT NULL
          UNION SELECT reply_to, mail_id FROM mails WHERE reply_to IS NOT NULL),
reach AS (SELECT mail_id, mail_id AS node FROM mails
          UNION SELECT reach.mail_id, edges.b FROM reach JOIN edges ON reach.node = edges.a),
threads AS (SELECT reach.mail_id, min(other.mail_id) AS thread_id
            FROM reach JOIN mails other ON other.mail_id = reach.node GROUP BY reach.mail_id)
SELECT mail_id, thread_id, count(*) OVER (PARTITION BY thread_id) AS thread_mails,
       row_number() OVER (PARTITION BY thread_id ORDER BY sent_at, mail_id) AS position
FROM threads JOIN mails USING (mail_id)
