-- Normalised text of each clean listing: title and location in both orders, age, lift, exterior, view.
SELECT run_date, link, bedrooms,
       trim(regexp_replace(lower(strip_accents(coalesce(location, '') || ' ' || coalesce(title, ''))), '[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]+', ' ', 'g')) AS lt,
       trim(regexp_replace(lower(strip_accents(coalesce(title, '') || ' ' || coalesce(location, ''))), '[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]+', ' ', 'g')) AS tl,
       trim(regexp_replace(lower(strip_accents(coalesce(age_text, ''))), '[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]+', ' ', 'g')) AS age_n,
       trim(regexp_replace(lower(strip_accents(coalesce(elevator, ''))), '[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]+', ' ', 'g')) AS el_n,
       trim(regexp_replace(lower(strip_accents(coalesce(exterior, ''))), '[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]+', ' ', 'g')) AS ex_n,
       trim(regexp_replace(lower(strip_accents(coalesce(view, ''))), '[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]+', ' ', 'g')) AS vw_n
FROM ({clean_listings})
