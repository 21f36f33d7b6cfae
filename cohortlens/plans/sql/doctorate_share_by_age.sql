-- Weighted share of women among computing doctorates per wave and age band (n >= 20).
WITH fmt AS (
  SELECT wave, source_format, count(*) AS c,
         coalesce(nullif(list_position(['csv', 'zip:csv', 'dta', 'sas7bdat'], source_format), 0), 5) AS rk
  FROM doctorate_survey GROUP BY wave, source_format
), chosen AS (
  SELECT wave, source_format FROM (
    SELECT *, row_number() OVER (PARTITION BY wave ORDER BY rk, source_format) AS rn FROM fmt) WHERE rn = 1
), p AS (
  SELECT CAST(t.resp_id AS BIGINT) AS resp_id, CAST(t.wave AS INTEGER) AS year,
         CASE WHEN upper(t.SEX) = 'F' THEN 1 ELSE 0 END AS is_woman,
         coalesce(CAST(t.WTSURVY AS DOUBLE), 1.0) AS wt,
         CAST(t.NDGMEMG AS INTEGER) AS field_num, CAST(t.N2OCPRMG AS INTEGER) AS occ_num,
         CAST(t.RACETHMP AS INTEGER) AS race_num, CAST(t.AGEGRP AS INTEGER) AS agegr_num,
         t.SEX, t.LFSTAT, t.SALARYP, t.EMSECDT, t.PDIX, t.TENI, t.TENSTA
  FROM doctorate_survey t JOIN chosen c ON t.wave = c.wave AND t.source_format = c.source_format
)
, b AS (SELECT *, CASE agegr_num WHEN 20 THEN 'Under 30' WHEN 25 THEN 'Under 30' WHEN 30 THEN '30-39' WHEN 35 THEN '30-39'
              WHEN 40 THEN '40-49' WHEN 45 THEN '40-49' WHEN 50 THEN '50-59' WHEN 55 THEN '50-59'
              WHEN 60 THEN '60+' WHEN 65 THEN '60+' WHEN 70 THEN '60+' END AS age_bracket FROM p WHERE field_num = 1)
, g AS (SELECT year, age_bracket, CAST(count(*) AS BIGINT) AS n,
         sum(CAST(wt AS DECIMAL(38,10))) AS tw,
         sum(CASE WHEN is_woman = 1 THEN CAST(wt AS DECIMAL(38,10)) ELSE 0 END) AS ww FROM b WHERE age_bracket IS NOT NULL GROUP BY year, age_bracket)
SELECT year, age_bracket, n, CASE WHEN tw > 0 THEN round_even(100.0 * CAST(ww AS DOUBLE) / CAST(tw AS DOUBLE) * 10, 0) / 10 END AS pct_women FROM g WHERE n >= 20
