-- Clean listings with their locality, kept when fit to serve as comparables.
WITH c AS ({clean_listings}), t AS (
  SELECT *, trim(regexp_replace(lower(strip_accents(coalesce(location, '') || ' ' || coalesce(title, ''))),
                '[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]+', ' ', 'g')) AS lt
  FROM c
), l AS (
  SELECT * EXCLUDE (lt),
         CASE WHEN contains(lt, 'usaquen') THEN 'usaquen' WHEN contains(lt, 'suba') THEN 'suba'
              WHEN contains(lt, 'chapinero') THEN 'chapinero' END AS locality
  FROM t
)
SELECT * FROM l
WHERE locality IS NOT NULL AND price IS NOT NULL AND area_m2 IS NOT NULL AND price_m2 IS NOT NULL AND price > 0
  AND area_m2 BETWEEN 25 AND 250 AND price_m2 BETWEEN 2000000 AND 30000000
