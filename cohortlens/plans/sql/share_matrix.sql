-- Dense race by band matrix of the share of women in computing for 2019 and 2023,
-- with an All Women margin row (n-weighted mean of published shares).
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
)
, cells AS (
SELECT year, race, age_bracket, CAST(n AS BIGINT) AS n,
       CASE WHEN tw > 0 THEN round_even(100.0 * CAST(ww AS DOUBLE) / CAST(tw AS DOUBLE) * 10, 0) / 10 END AS pct_women
FROM p WHERE parent_n >= 30 AND age_bracket <> 'Unknown' AND n >= 15
)
, margin AS (
  SELECT year, 'All Women' AS race, age_bracket, CAST(sum(n) AS BIGINT) AS n,
         round_even(sum(pct_women * n) / sum(n) * 10, 0) / 10 AS pct_women
  FROM cells WHERE pct_women IS NOT NULL GROUP BY year, age_bracket
), allc AS (SELECT * FROM cells UNION ALL SELECT * FROM margin),
grid AS (
  SELECT y.year, r.race, r.race_ord, a.age_bracket, a.band_ord
  FROM (VALUES (2019), (2023)) y(year),
       (VALUES ('Asian', 1), ('Black', 2), ('Hispanic', 3), ('Multiracial', 4), ('White', 5), ('All Women', 6)) r(race, race_ord),
       (VALUES ('Under 25', 1), ('25-34', 2), ('35-44', 3), ('45-54', 4), ('55-64', 5), ('65+', 6)) a(age_bracket, band_ord)
)
SELECT CAST(g.year AS INTEGER) AS year, g.race, CAST(g.race_ord AS INTEGER) AS race_ord, g.age_bracket,
       CAST(g.band_ord AS INTEGER) AS band_ord, c.n, c.pct_women
FROM grid g LEFT JOIN allc c ON c.year = g.year AND c.race = g.race AND c.age_bracket = g.age_bracket
