-- Send attempts per batch: counts, failures, exit status, commit flag and masked error texts.
WITH d AS (SELECT DISTINCT * FROM delivery_log)
SELECT batch_id,
       count(*)::BIGINT AS attempts,
       count(*) FILTER (WHERE ok IS NOT TRUE)::BIGINT AS failures,
       CASE WHEN count(*) FILTER (WHERE ok IS NOT TRUE) > 0 THEN 2 ELSE 0 END AS status,
       count(*) FILTER (WHERE ok IS NOT TRUE) < count(*) AS committed,
       list_sort(list_distinct(coalesce(list(replace(error, '7000000000:AAHdemoTokenNotReal_x9Qw', '***'))
                 FILTER (WHERE error IS NOT NULL), []))) AS errors
FROM d
GROUP BY batch_id
