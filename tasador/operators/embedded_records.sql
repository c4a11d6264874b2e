-- One row per serialized record after the results marker of each embedded page.
WITH p AS (
  SELECT page_id, crawl_id, url, substr(html, instr(html, 'initialResults')) AS chunk
  FROM crawl_pages
  WHERE page_kind = 'embedded' AND html IS NOT NULL AND instr(html, 'initialResults') > 0
), s AS (
  SELECT page_id, crawl_id, url, unnest(string_split(chunk, '{\"contactPhone\"')) AS record,
         generate_subscripts(string_split(chunk, '{\"contactPhone\"'), 1) - 1 AS pos
  FROM p
)
SELECT page_id, crawl_id, pos::INTEGER AS pos,
       coalesce(NULLIF(regexp_extract(url, '/bogota/([a-z-]+)', 1), ''), 'zona') AS zone, record
FROM s WHERE pos > 0
