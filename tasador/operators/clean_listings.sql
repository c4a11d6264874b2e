-- Clean listings: the first-loaded raw row of each (run_date, link), typed.
WITH f AS (
  SELECT DISTINCT ON (run_date, link) * FROM raw_listings ORDER BY run_date, link, ingest_seq
), a AS (
  SELECT *,
         CASE WHEN regexp_extract(area, '(?i)([0-9.,]+)\s*m(?:ts?)?[²2]', 1) <> ''
              THEN regexp_extract(area, '(?i)([0-9.,]+)\s*m(?:ts?)?[²2]', 1)
              ELSE regexp_extract(area, '(?i)([0-9.,]+)\s*m(?:ts?)?\b', 1) END AS area_raw
  FROM f
), t AS (
  SELECT *,
         TRY_CAST(NULLIF(regexp_replace(regexp_extract(price, '([0-9][0-9.,]{5,})', 1), '[^0-9]', '', 'g'), '') AS BIGINT) AS price_v,
         CASE WHEN area_raw = '' OR area_raw IS NULL THEN NULL
              WHEN instr(reverse(area_raw), '.') > 0 AND instr(reverse(area_raw), ',') > 0 THEN
                   CASE WHEN instr(reverse(area_raw), ',') < instr(reverse(area_raw), '.')
                        THEN TRY_CAST(replace(replace(area_raw, '.', ''), ',', '.') AS DOUBLE)
                        ELSE TRY_CAST(replace(area_raw, ',', '') AS DOUBLE) END
              WHEN instr(reverse(area_raw), ',') > 0 THEN TRY_CAST(replace(area_raw, ',', '.') AS DOUBLE)
              WHEN instr(reverse(area_raw), '.') - 1 > 2 THEN TRY_CAST(replace(area_raw, '.', '') AS DOUBLE)
              ELSE TRY_CAST(area_raw AS DOUBLE) END AS area_v
  FROM a
)
SELECT run_date, link, title,
       price_v AS price,
       TRY_CAST(NULLIF(regexp_extract(bedrooms, '([0-9]+)', 1), '') AS INTEGER) AS bedrooms,
       TRY_CAST(NULLIF(regexp_extract(bathrooms, '([0-9]+)', 1), '') AS INTEGER) AS bathrooms,
       area_v AS area_m2,
       TRY_CAST(NULLIF(regexp_extract(stratum, '([0-9]+)', 1), '') AS INTEGER) AS stratum,
       TRY_CAST(NULLIF(regexp_replace(regexp_extract(admin_fee, '([0-9][0-9.,]{5,})', 1), '[^0-9]', '', 'g'), '') AS BIGINT) AS admin_fee,
       TRY_CAST(NULLIF(regexp_extract(parking, '([0-9]+)', 1), '') AS INTEGER) AS parking,
       coalesce(age_text, '') AS age_text, coalesce(location, '') AS location, coalesce(elevator, '') AS elevator,
       coalesce(exterior, '') AS exterior, coalesce(view, '') AS view,
       TRY_CAST(NULLIF(regexp_extract(floor, '([0-9]+)', 1), '') AS INTEGER) AS floor,
       CASE WHEN price_v IS NULL OR area_v IS NULL OR area_v = 0 THEN NULL
            ELSE round_even(price_v::DOUBLE / area_v * 100, 0) / 100 END AS price_m2,
       source, ingest_seq
FROM t
