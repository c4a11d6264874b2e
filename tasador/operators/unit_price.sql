-- Price, area and price per m² (half-even, two places) of each raw listing row.
SELECT ingest_seq, price, area_m2,
       CASE WHEN price IS NULL OR area_m2 IS NULL OR area_m2 = 0 THEN NULL
            ELSE round_even(price::DOUBLE / area_m2 * 100, 0) / 100 END AS price_m2
FROM ({money_columns}) JOIN ({area_column}) USING (ingest_seq)
