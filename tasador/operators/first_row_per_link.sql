-- First-loaded raw row of each (run_date, link).
SELECT DISTINCT ON (run_date, link)
       run_date, link, title, price, bedrooms, bathrooms, area, stratum, admin_fee, age_text, location, parking,
       floor, elevator, exterior, view, source, loaded_at, ingest_seq
FROM raw_listings
ORDER BY run_date, link, ingest_seq
