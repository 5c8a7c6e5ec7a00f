-- Keep a record unless an earlier record (lower partition, offset) has the same key and value.
SELECT t.topic_partition, t.topic_offset, t.record_key, t.log_ts, t.value
FROM mail_topic t
WHERE t.record_key IS NULL OR NOT EXISTS (
  SELECT 1 FROM mail_topic u
  WHERE u.record_key = t.record_key AND u.value = t.value
    AND (u.topic_partition < t.topic_partition
         OR (u.topic_partition = t.topic_partition AND u.topic_offset < t.topic_offset)))
