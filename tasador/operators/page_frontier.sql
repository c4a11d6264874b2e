-- Result-page URLs 1..max_pages of every search.
SELECT search_id, page_no::INTEGER AS page_no,
       CASE WHEN instr(start_url, '?') > 0
            THEN regexp_replace(split_part(start_url, '?', 1), '/+$', '') || '/pagina' || page_no::VARCHAR
                 || '?' || substr(start_url, instr(start_url, '?') + 1)
            ELSE regexp_replace(start_url, '/+$', '') || '/pagina' || page_no::VARCHAR END AS url
FROM search_urls, range(1, max_pages + 1) AS t(page_no)
