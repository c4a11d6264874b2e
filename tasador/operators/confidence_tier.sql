-- Confidence tier of each market listing's comparable count.
SELECT run_date, link, comp_count,
       CASE WHEN comp_count >= 10 THEN 'alta' WHEN comp_count >= 5 THEN 'media' WHEN comp_count >= 1 THEN 'baja' END AS confidence
FROM ({comparables})
