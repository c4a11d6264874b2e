-- Admin fee per m² of each market listing against the median of its locality on the same day.
WITH m AS ({market}), a AS (
  SELECT run_date, link, locality, admin_fee::DOUBLE / area_m2 AS admin_m2 FROM m
)
SELECT run_date, link, locality, admin_m2,
       median(admin_m2) OVER (PARTITION BY run_date, locality) AS admin_median_m2,
       CASE WHEN admin_m2 IS NULL THEN NULL
            ELSE admin_m2 <= median(admin_m2) OVER (PARTITION BY run_date, locality) END AS admin_low
FROM a
