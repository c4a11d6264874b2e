-- Digest recipients: subscribers in ascending id order, numbered from 1.
SELECT chat_id::VARCHAR AS chat_id, (row_number() OVER (ORDER BY chat_id))::INTEGER AS position
FROM ({subscribers})
