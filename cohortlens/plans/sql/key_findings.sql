-- Newest-year headline rows of the survey and labour tables: each table's own newest year.
WITH sa AS (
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
),
dsa AS (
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
),
gap AS (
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
),
ten AS (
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
),
grp AS (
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
  , b AS (SELECT *, CASE race_num WHEN 1 THEN 'Hispanic' WHEN 2 THEN 'Am. Indian/AK Native' WHEN 3 THEN 'Asian'
                WHEN 4 THEN 'Black' WHEN 5 THEN 'White' WHEN 6 THEN 'Native Hawaiian/Pac. Isl.'
                WHEN 7 THEN 'Multiracial' END AS race FROM p WHERE field_num = 1)
  , g AS (SELECT year, race, CAST(count(*) AS BIGINT) AS n,
           sum(CAST(wt AS DECIMAL(38,10))) AS tw,
           sum(CASE WHEN is_woman = 1 THEN CAST(wt AS DECIMAL(38,10)) ELSE 0 END) AS ww FROM b WHERE race IS NOT NULL GROUP BY year, race)
  SELECT year, race, n, CASE WHEN tw > 0 THEN round_even(100.0 * CAST(ww AS DOUBLE) / CAST(tw AS DOUBLE) * 10, 0) / 10 END AS pct_women FROM g WHERE n >= 15
),
oba AS (
  WITH g AS (
    SELECT source_file, sheet, row_idx, cells,
           CAST(regexp_extract(source_file, '(\d{4})', 1) AS INTEGER) AS year,
           lower(regexp_replace(cells[1], '^\s+|\s+$', '', 'g')) AS lbl,
           regexp_replace(cells[1], '^\s+|\s+$', '', 'g') AS occupation_full
    FROM occupation_grid
  ), m AS (
    SELECT *, CASE
        WHEN contains(lbl, 'computer and mathematical') THEN 'CS & Math (all)'
        WHEN contains(lbl, 'computer and information systems managers') THEN 'CS Managers'
        WHEN contains(lbl, 'software developers') THEN 'Software Developers'
        WHEN contains(lbl, 'information security analysts') THEN 'Information Security Analysts'
        WHEN contains(lbl, 'computer systems analysts') THEN 'Computer Systems Analysts'
        WHEN contains(lbl, 'computer programmers') THEN 'Computer Programmers'
        WHEN contains(lbl, 'database administrators') THEN 'Database Administrators'
        WHEN contains(lbl, 'network and computer systems administrators') THEN 'Network & Systems Admins'
        WHEN contains(lbl, 'computer network architects') THEN 'Computer Network Architects'
        WHEN contains(lbl, 'computer support specialists') THEN 'Computer Support Specialists'
        WHEN contains(lbl, 'computer hardware engineers') THEN 'Computer Hardware Engineers' END AS occupation FROM g
  ), sx AS (
    SELECT year, occupation, occupation_full, row_idx AS share_row,
           CASE WHEN regexp_full_match(regexp_replace(cells[2], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_replace(cells[2], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS total_employed_k, CASE WHEN regexp_full_match(regexp_replace(cells[3], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_replace(cells[3], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS pct_women
    FROM m WHERE sheet = 'cpsaat11' AND occupation IS NOT NULL
  ), ag AS (
    SELECT m.year, m.occupation, m.row_idx AS age_row, b.age_bracket, b.pos,
           CASE WHEN regexp_full_match(regexp_replace(m.cells[b.pos + 1], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_replace(m.cells[b.pos + 1], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS count_k
    FROM m, (VALUES (1, 'total'), (2, 'age_16_19'), (3, 'age_20_24'), (4, 'age_25_34'), (5, 'age_35_44'),
                    (6, 'age_45_54'), (7, 'age_55_64'), (8, 'age_65_plus')) b(pos, age_bracket)
    WHERE m.sheet = 'cpsaat11b' AND m.occupation IS NOT NULL
  ), al AS (
    SELECT ag.year, ag.occupation, ag.age_bracket, ag.count_k, sx.pct_women, sx.total_employed_k,
           round_even(ag.count_k * (sx.pct_women / 100) * 10, 0) / 10 AS women_count_k_approx,
           'women_count estimated from occupation-level pct_women × age_bracket_total' AS data_note,
           ag.age_row, sx.share_row
    FROM ag LEFT JOIN sx ON sx.year = ag.year AND sx.occupation = ag.occupation
  )
  SELECT year, occupation, age_bracket, count_k FROM ag
),
found AS (
  SELECT 'graduate' AS source, 'share_by_age' AS "table", year, age_bracket AS label,
         pct_women AS value, total_n AS n FROM sa
  UNION ALL
  SELECT 'doctorate', 'doctorate_share_by_age', year, age_bracket, pct_women, n FROM dsa
  UNION ALL
  SELECT 'doctorate', 'weighted_pay_gap', year, sex, median_salary, n FROM gap
  UNION ALL
  SELECT 'doctorate', 'salary_ratio', year, 'Women / Men', min(salary_ratio), CAST(NULL AS BIGINT)
  FROM gap WHERE salary_ratio IS NOT NULL GROUP BY year
  UNION ALL
  SELECT 'doctorate', 'tenure_funnel', year, tenure_stage, pct_women, n FROM ten
  UNION ALL
  SELECT 'doctorate', 'doctorate_share_by_group', year, race, pct_women, n FROM grp
  UNION ALL
  SELECT 'labour', 'software_developers_by_age', year, age_bracket, count_k, CAST(NULL AS BIGINT)
  FROM oba WHERE occupation = 'Software Developers' AND age_bracket <> 'total'
)
SELECT source, "table", CAST(year AS INTEGER) AS year, label, CAST(value AS DOUBLE) AS value, CAST(n AS BIGINT) AS n
FROM found
QUALIFY year = max(year) OVER (PARTITION BY "table")
