-- Price and admin fee of each raw listing row as whole pesos.
SELECT ingest_seq,
       TRY_CAST(NULLIF(regexp_replace(regexp_extract(price, '([0-9][0-9.,]{5,})', 1), '[^0-9]', '', 'g'), '') AS BIGINT) AS price,
       TRY_CAST(NULLIF(regexp_replace(regexp_extract(admin_fee, '([0-9][0-9.,]{5,})', 1), '[^0-9]', '', 'g'), '') AS BIGINT) AS admin_fee
FROM (SELECT DISTINCT ON (ingest_seq) * FROM raw_listings)
