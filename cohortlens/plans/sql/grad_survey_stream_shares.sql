-- Streaming share of women in computing per wave and band, once all rows are read.
WITH r AS (
  SELECT wave AS year,
         coalesce(SEX, SEX_2023, GENDER) AS sex_raw,
         TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(coalesce(N2OCPRMG, NOCPRMG), '^\s+|\s+$', '', 'g'),
              '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN regexp_replace(coalesce(N2OCPRMG, NOCPRMG), '^\s+|\s+$', '', 'g') END AS DOUBLE) AS occ,
         coalesce(TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(WTSURVY, '^\s+|\s+$', '', 'g'),
              '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN regexp_replace(WTSURVY, '^\s+|\s+$', '', 'g') END AS DOUBLE), 1.0) AS w,
         TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(AGEGR, '^\s+|\s+$', '', 'g'),
              '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN regexp_replace(AGEGR, '^\s+|\s+$', '', 'g') END AS DOUBLE) AS age_code
  FROM grad_survey
), b AS (
  SELECT year, sex_raw, w,
         CASE age_code WHEN 20 THEN 'Under 25' WHEN 25 THEN '25-34' WHEN 30 THEN '25-34'
              WHEN 35 THEN '35-44' WHEN 40 THEN '35-44' WHEN 45 THEN '45-54' WHEN 50 THEN '45-54'
              WHEN 55 THEN '55-64' WHEN 60 THEN '55-64' WHEN 65 THEN '65+' WHEN 70 THEN '65+'
              ELSE 'Unknown' END AS age_bracket
  FROM r WHERE occ = 1
), g AS (
  SELECT year, age_bracket, count(*) AS total_n,
         count(*) FILTER (WHERE upper(sex_raw) = 'F') AS women_n,
         sum(CAST(w AS DECIMAL(38,10))) AS tw,
         sum(CASE WHEN upper(sex_raw) = 'F' THEN CAST(w AS DECIMAL(38,10)) ELSE 0 END) AS ww
  FROM b WHERE age_bracket <> 'Unknown' GROUP BY year, age_bracket
)
SELECT year, age_bracket, CAST(total_n AS BIGINT) AS total_n, CAST(women_n AS BIGINT) AS women_n,
       CAST(tw AS DOUBLE) AS total_wt,
       CASE WHEN tw > 0 THEN round_even(100.0 * CAST(ww AS DOUBLE) / CAST(tw AS DOUBLE) * 10, 0) / 10 END AS pct_women
FROM g
