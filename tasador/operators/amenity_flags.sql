-- Lift, exterior and view of each clean listing as true, false or unknown.
SELECT run_date, link,
       CASE WHEN el_n IN ('si', 's', 'yes', 'true', '1') THEN true WHEN el_n IN ('no', 'n', 'false', '0') THEN false END AS has_elevator,
       CASE WHEN ex_n IN ('si', 's', 'yes', 'true', '1') THEN true WHEN ex_n IN ('no', 'n', 'false', '0') THEN false END AS is_exterior,
       CASE WHEN vw_n IN ('si', 's', 'yes', 'true', '1') THEN true WHEN vw_n IN ('no', 'n', 'false', '0') THEN false END AS has_view
FROM ({text_features})
