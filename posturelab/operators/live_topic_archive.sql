-- Broker records in the layout of the message archive; ids come from the last header of their name.
SELECT topic, kafka_partition, kafka_offset, kafka_ts, key, value,
       CASE WHEN regexp_full_match(user_text, '[0-9]+') THEN TRY_CAST(user_text AS BIGINT) END AS user_id,
       CASE WHEN regexp_full_match(chair_text, '[0-9]+') THEN TRY_CAST(chair_text AS BIGINT) END AS chair_id
FROM (
    SELECT *, list_filter(headers, lambda h: h.key = 'user-id')[-1].value AS user_text,
           list_filter(headers, lambda h: h.key = 'chair-id')[-1].value AS chair_text
    FROM broker_records
)
