-- Successive prices of each link over the run dates, with the cut at each step and the number of cuts in a row.
WITH c AS ({clean_listings}), p AS (
  SELECT link, run_date, price, lag(price) OVER (PARTITION BY link ORDER BY run_date) AS before FROM c WHERE price IS NOT NULL
), s AS (
  SELECT *, row_number() OVER (PARTITION BY link ORDER BY run_date) AS step FROM p WHERE before IS NULL OR before <> price
)
SELECT link, step::INTEGER AS step, run_date, price, before AS previous_price, before - price AS cut,
       CASE WHEN before <> 0 THEN (before - price)::DOUBLE / before END AS cut_ratio,
       (step - (SELECT max(r.step) FROM s r WHERE r.link = s.link AND r.step <= s.step AND (r.before IS NULL OR r.price > r.before)))::INTEGER AS falls
FROM s
