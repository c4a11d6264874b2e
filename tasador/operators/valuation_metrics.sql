-- Discount to comparables, after-repair value, gross margin and margin ratio of each market listing.
WITH m AS ({market}), c AS ({comparables})
SELECT m.run_date, m.link,
       1 - m.price_m2 / c.comp_median_m2 AS discount,
       round_even(c.comp_median_m2 * m.area_m2, 0)::BIGINT AS arv,
       round_even(c.comp_median_m2 * m.area_m2, 0)::BIGINT - m.price AS gross_margin,
       (round_even(c.comp_median_m2 * m.area_m2, 0)::BIGINT - m.price)::DOUBLE / m.price AS margin_ratio
FROM m JOIN c USING (run_date, link)
