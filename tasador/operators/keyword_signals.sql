-- Opportunity phrases found in each clean listing's title and location, weighted and capped.
WITH p AS (SELECT * FROM (VALUES (1, 'para remodelar', 12), (2, 'remodelar', 9), (3, 'precio negociable', 8),
                                 (4, 'negociable', 5), (5, 'venta urgente', 10), (6, 'oportunidad', 6),
                                 (7, 'remate', 4), (8, 'sucesion', 3)) AS t(ord, phrase, weight)),
f AS (SELECT run_date, link, tl FROM ({text_features}))
SELECT f.run_date, f.link,
       least(20, coalesce(sum(p.weight), 0))::INTEGER AS keyword_score,
       coalesce(string_agg(p.phrase, ', ' ORDER BY p.ord), '') AS signals
FROM f LEFT JOIN p ON contains(f.tl, p.phrase)
GROUP BY f.run_date, f.link
