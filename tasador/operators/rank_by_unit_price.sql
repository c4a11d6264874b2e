-- Unsent listings with a price per m², numbered per batch from the cheapest.
SELECT batch_id, link,
       (row_number() OVER (PARTITION BY batch_id ORDER BY price_m2, ingest_seq))::INTEGER AS rank, price_m2
FROM ({unsent_listings})
WHERE price_m2 IS NOT NULL
