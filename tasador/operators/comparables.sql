-- Other same-day, same-locality market listings with area within 70-130% of each listing's own:
-- their count and exact median price per m².
WITH m AS ({market})
SELECT a.run_date, a.link, a.locality, a.area_m2, a.price_m2,
       count(b.link)::BIGINT AS comp_count, median(b.price_m2) AS comp_median_m2
FROM m a LEFT JOIN m b
  ON a.run_date = b.run_date AND a.locality = b.locality AND a.link <> b.link
 AND b.area_m2 >= a.area_m2 * 0.7 AND b.area_m2 <= a.area_m2 * 1.3
GROUP BY a.run_date, a.link, a.locality, a.area_m2, a.price_m2
