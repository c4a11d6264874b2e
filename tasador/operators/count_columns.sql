-- Bedrooms, bathrooms, stratum, parking and floor as the first run of digits.
SELECT ingest_seq,
       TRY_CAST(NULLIF(regexp_extract(bedrooms, '([0-9]+)', 1), '') AS INTEGER) AS bedrooms,
       TRY_CAST(NULLIF(regexp_extract(bathrooms, '([0-9]+)', 1), '') AS INTEGER) AS bathrooms,
       TRY_CAST(NULLIF(regexp_extract(stratum, '([0-9]+)', 1), '') AS INTEGER) AS stratum,
       TRY_CAST(NULLIF(regexp_extract(parking, '([0-9]+)', 1), '') AS INTEGER) AS parking,
       TRY_CAST(NULLIF(regexp_extract(floor, '([0-9]+)', 1), '') AS INTEGER) AS floor
FROM (SELECT DISTINCT ON (ingest_seq) * FROM raw_listings)
