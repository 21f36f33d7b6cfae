-- Weighted lower median salary of employed computing doctorates per wave and sex code, with the ratio.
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
, s AS (SELECT * FROM p WHERE field_num = 1 AND LFSTAT = 1 AND SALARYP IS NOT NULL AND SALARYP < 9999990)
, ok AS (SELECT year FROM s GROUP BY year HAVING count(*) >= 50)
, v AS (SELECT year, SEX, SALARYP AS sal, sum(CAST(wt AS DECIMAL(38,10))) AS vw, count(*) AS vn
        FROM s WHERE year IN (SELECT year FROM ok) AND SEX IS NOT NULL GROUP BY year, SEX, SALARYP)
, c AS (SELECT *, sum(vw) OVER (PARTITION BY year, SEX ORDER BY sal ROWS UNBOUNDED PRECEDING) AS cum,
               sum(vw) OVER (PARTITION BY year, SEX) AS tot, sum(vn) OVER (PARTITION BY year, SEX) AS n FROM v)
, m AS (SELECT year, SEX, min(sal) AS median_salary, CAST(max(n) AS BIGINT) AS n FROM c WHERE cum * 2 >= tot GROUP BY year, SEX)
, l AS (SELECT year, CASE WHEN upper(SEX) = 'F' THEN 'Women' ELSE 'Men' END AS sex, median_salary, n FROM m)
, w AS (SELECT *, count(*) OVER (PARTITION BY year) AS k,
               sum(CASE WHEN sex = 'Women' THEN 1 ELSE 0 END) OVER (PARTITION BY year) AS kw,
               sum(CASE WHEN sex = 'Men' THEN 1 ELSE 0 END) OVER (PARTITION BY year) AS km,
               max(CASE WHEN sex = 'Women' THEN median_salary END) OVER (PARTITION BY year) AS wm,
               max(CASE WHEN sex = 'Men' THEN median_salary END) OVER (PARTITION BY year) AS mm FROM l)
SELECT year, sex, median_salary, n,
       CASE WHEN k = 2 AND kw = 1 AND km = 1 AND mm > 0 THEN round_even(wm / mm * 1000, 0) / 1000 END AS salary_ratio
FROM w
