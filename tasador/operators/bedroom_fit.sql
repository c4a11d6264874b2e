-- Whether each clean listing's bedroom count suits its micro-zone (three in two named zones, else two).
SELECT run_date, link,
       CASE WHEN bedrooms IS NULL THEN NULL
            ELSE bedrooms = CASE WHEN contains(tl, 'santa barbara') OR contains(tl, 'santa ana') THEN 3 ELSE 2 END END AS bedrooms_ok
FROM ({text_features})
