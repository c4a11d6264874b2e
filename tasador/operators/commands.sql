-- Decoded start, stop and help commands, one per distinct update id.
WITH u AS (
  SELECT update_id, min(body) AS body FROM chat_updates GROUP BY update_id
), j AS (
  SELECT update_id, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body::JSON END AS doc FROM u
), m AS (
  SELECT update_id,
         CASE WHEN json_type(doc, '$.message') = 'OBJECT'
                   AND (json_extract(doc, '$.message.chat') IS NOT NULL OR json_extract(doc, '$.message.text') IS NOT NULL
                        OR json_extract(doc, '$.message.from') IS NOT NULL)
              THEN json_extract(doc, '$.message') ELSE json_extract(doc, '$.edited_message') END AS msg
  FROM j
), f AS (
  SELECT update_id,
         json_extract_string(msg, '$.chat.id') AS raw_id,
         regexp_replace(coalesce(json_extract_string(msg, '$.text'), ''), '^\s+|\s+$', '', 'g') AS text,
         json_extract_string(msg, '$.from.first_name') AS first_name
  FROM m
  WHERE json_type(msg) = 'OBJECT'
), c AS (
  SELECT update_id,
         CASE WHEN regexp_matches(raw_id, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(raw_id) AS BIGINT) END AS chat_id,
         CASE WHEN starts_with(text, '/start') THEN 'start' WHEN starts_with(text, '/stop') THEN 'stop'
              WHEN starts_with(text, '/help') THEN 'help' END AS command,
         first_name
  FROM f
)
SELECT update_id, chat_id, command, first_name FROM c WHERE chat_id IS NOT NULL AND command IS NOT NULL
