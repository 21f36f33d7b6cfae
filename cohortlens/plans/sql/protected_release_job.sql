-- Every race by band cell of women in computing: published, too small, or withheld to protect the band's
-- only small cell, which would otherwise follow from the band's total.
WITH r AS (
  SELECT wave AS year,
         upper(coalesce(SEX, SEX_2023, GENDER)) = 'F' AS woman,
         TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(coalesce(N2OCPRMG, NOCPRMG), '^\s+|\s+$', '', 'g'),
              '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN regexp_replace(coalesce(N2OCPRMG, NOCPRMG), '^\s+|\s+$', '', 'g') END AS DOUBLE) AS occ,
         coalesce(TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(WTSURVY, '^\s+|\s+$', '', 'g'),
              '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN regexp_replace(WTSURVY, '^\s+|\s+$', '', 'g') END AS DOUBLE), 1.0) AS w,
         TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(AGEGR, '^\s+|\s+$', '', 'g'),
              '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN regexp_replace(AGEGR, '^\s+|\s+$', '', 'g') END AS DOUBLE) AS age_code,
         TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(RACETHM, '^\s+|\s+$', '', 'g'),
              '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN regexp_replace(RACETHM, '^\s+|\s+$', '', 'g') END AS DOUBLE) AS race_code
  FROM grad_survey
), b AS (
  SELECT year, woman, w,
         CASE age_code WHEN 20 THEN 'Under 25' WHEN 25 THEN '25-34' WHEN 30 THEN '25-34'
              WHEN 35 THEN '35-44' WHEN 40 THEN '35-44' WHEN 45 THEN '45-54' WHEN 50 THEN '45-54'
              WHEN 55 THEN '55-64' WHEN 60 THEN '55-64' WHEN 65 THEN '65+' WHEN 70 THEN '65+'
              ELSE 'Unknown' END AS age_bracket,
         CASE race_code WHEN 1 THEN 'Hispanic' WHEN 2 THEN 'Am. Indian/AK Native' WHEN 3 THEN 'Asian'
              WHEN 4 THEN 'Black' WHEN 5 THEN 'White' WHEN 6 THEN 'Native Hawaiian/Pac. Isl.'
              WHEN 7 THEN 'Multiracial' END AS race
  FROM r WHERE occ = 1
), c AS (
  SELECT year, race, age_bracket, count(*) AS n,
         sum(CAST(w AS DECIMAL(38,10))) AS tw,
         sum(CASE WHEN woman THEN CAST(w AS DECIMAL(38,10)) ELSE 0 END) AS ww
  FROM b WHERE race IS NOT NULL GROUP BY year, race, age_bracket
), p AS (
  SELECT *, sum(n) OVER (PARTITION BY year, race) AS parent_n FROM c
), s AS (
  SELECT *, parent_n >= 30 AND n >= 15 AS large FROM p WHERE age_bracket <> 'Unknown'
), o AS (
  SELECT *, count(*) FILTER (WHERE NOT large) OVER (PARTITION BY year, age_bracket) AS hidden,
         row_number() OVER (PARTITION BY year, age_bracket, large ORDER BY n, race) AS place FROM s
), t AS (
  SELECT *, CASE WHEN NOT large THEN 'small' WHEN hidden = 1 AND place = 1 THEN 'secondary' ELSE 'published' END AS status FROM o
)
SELECT CAST(year AS INTEGER) AS year, race, age_bracket, status, CASE WHEN status = 'published' THEN CAST(n AS BIGINT) END AS n,
       CASE WHEN status = 'published' AND tw > 0 THEN round_even(100.0 * CAST(ww AS DOUBLE) / CAST(tw AS DOUBLE) * 10, 0) / 10 END AS pct_women
FROM t
