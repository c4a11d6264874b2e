-- First configured locality named in each clean listing's location and title.
SELECT run_date, link,
       CASE WHEN contains(lt, 'usaquen') THEN 'usaquen' WHEN contains(lt, 'suba') THEN 'suba'
            WHEN contains(lt, 'chapinero') THEN 'chapinero' END AS locality
FROM ({text_features})
