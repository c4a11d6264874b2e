-- Building-age suitability of each clean listing.
SELECT run_date, link,
       CASE WHEN age_n = '' THEN NULL
            WHEN contains(age_n, 'menor') OR contains(age_n, '1 ano') OR contains(age_n, '1 a 5') OR contains(age_n, '0 y 5')
              OR contains(age_n, '5 a 10') OR contains(age_n, '5 y 10') OR contains(age_n, '10 a 20') OR contains(age_n, '10 y 20') THEN true
            WHEN contains(age_n, 'mas de 30') THEN false END AS age_ok
FROM ({text_features})
