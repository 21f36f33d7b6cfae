-- Weighted share of women per tenure stage among computing doctorates at four-year colleges.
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
, a AS (SELECT * FROM p WHERE field_num = 1 AND EMSECDT = '11' AND NOT coalesce(TENI = 'L', false))
, ok AS (SELECT year FROM a GROUP BY year HAVING count(*) >= 30)
, g AS (SELECT year, TENSTA, CAST(count(*) AS BIGINT) AS n,
         sum(CAST(wt AS DECIMAL(38,10))) AS tw,
         sum(CASE WHEN is_woman = 1 THEN CAST(wt AS DECIMAL(38,10)) ELSE 0 END) AS ww FROM a WHERE year IN (SELECT year FROM ok) AND TENSTA IS NOT NULL GROUP BY year, TENSTA)
SELECT year, CASE TENSTA WHEN '1' THEN 'Tenured' WHEN '2' THEN 'On tenure track' WHEN '3' THEN 'Not on track'
                  WHEN '4' THEN 'No system' ELSE 'Stage ' || TENSTA END AS tenure_stage, n, CASE WHEN tw > 0 THEN round_even(100.0 * CAST(ww AS DOUBLE) / CAST(tw AS DOUBLE) * 10, 0) / 10 END AS pct_women FROM g
