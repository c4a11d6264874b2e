-- Clean listings of each batch whose link the digest did not send in an earlier batch.
WITH c AS ({clean_listings}), f AS (
  SELECT link, min(batch_id) AS first_batch FROM sent_links WHERE channel = 'digest' GROUP BY link
)
SELECT strftime(c.run_date, '%Y-%m-%d') AS batch_id, c.*
FROM c LEFT JOIN f USING (link)
WHERE f.first_batch IS NULL OR f.first_batch >= strftime(c.run_date, '%Y-%m-%d')
