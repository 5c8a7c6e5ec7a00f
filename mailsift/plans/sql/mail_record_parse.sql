SELECT topic_partition, topic_offset, record_key,
       j->>'to' AS "to", j->>'from' AS "from", j->>'message' AS message, j->>'time_sent' AS time_sent,
       CASE WHEN j IS NULL THEN value END AS corrupt_record
FROM (SELECT *, CASE WHEN json_valid(value)
                     THEN (CASE WHEN json_type(value) = 'OBJECT' THEN value::JSON END) END AS j
      FROM mail_topic)
