-- Area of each raw listing row in square metres across units and decimal conventions.
WITH r AS (
  SELECT DISTINCT ON (ingest_seq) ingest_seq, area FROM raw_listings
), m AS (
  SELECT ingest_seq,
         CASE WHEN regexp_extract(area, '(?i)([0-9.,]+)\s*m(?:ts?)?[²2]', 1) <> ''
              THEN regexp_extract(area, '(?i)([0-9.,]+)\s*m(?:ts?)?[²2]', 1)
              ELSE regexp_extract(area, '(?i)([0-9.,]+)\s*m(?:ts?)?\b', 1) END AS raw
  FROM r
), s AS (
  SELECT ingest_seq, raw, instr(reverse(raw), '.') AS dot_end, instr(reverse(raw), ',') AS comma_end FROM m
)
SELECT ingest_seq,
       CASE WHEN raw = '' OR raw IS NULL THEN NULL
            WHEN dot_end > 0 AND comma_end > 0 THEN
                 CASE WHEN comma_end < dot_end THEN TRY_CAST(replace(replace(raw, '.', ''), ',', '.') AS DOUBLE)
                      ELSE TRY_CAST(replace(raw, ',', '') AS DOUBLE) END
            WHEN comma_end > 0 THEN TRY_CAST(replace(raw, ',', '.') AS DOUBLE)
            WHEN dot_end > 0 AND dot_end - 1 > 2 THEN TRY_CAST(replace(raw, '.', '') AS DOUBLE)
            ELSE TRY_CAST(raw AS DOUBLE) END AS area_m2
FROM s
