-- Graduates in computing by sex and age band, and what the next wave finds them doing.
WITH r AS (
  SELECT resp_id, wave AS year, TRY_CAST(regexp_replace(LFSTAT, '^\s+|\s+$', '', 'g') AS DOUBLE) AS status,
         upper(regexp_replace(coalesce(SEX, SEX_2023, GENDER), '^\s+|\s+$', '', 'g')) AS s,
         TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(AGEGR, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN regexp_replace(AGEGR, '^\s+|\s+$', '', 'g') END AS DOUBLE) AS age_code,
         TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(coalesce(N2OCPRMG, NOCPRMG), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN regexp_replace(coalesce(N2OCPRMG, NOCPRMG), '^\s+|\s+$', '', 'g') END AS DOUBLE) AS occ,
         TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(NBAMEMG, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN regexp_replace(NBAMEMG, '^\s+|\s+$', '', 'g') END AS DOUBLE) AS fld,
         TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(RACETHM, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN regexp_replace(RACETHM, '^\s+|\s+$', '', 'g') END AS DOUBLE) AS race,
         TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(WTSURVY, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN regexp_replace(WTSURVY, '^\s+|\s+$', '', 'g') END AS DOUBLE) AS w,
         TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(SALARY, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN regexp_replace(SALARY, '^\s+|\s+$', '', 'g') END AS DOUBLE) AS salary
  FROM grad_survey
), h AS (
SELECT CAST(resp_id AS BIGINT) AS resp_id, CAST(year AS INTEGER) AS year,
       CASE WHEN s IN ('F', '2') THEN 'F' WHEN s IN ('M', '1') THEN 'M' END AS sex,
       CASE age_code WHEN 20 THEN 'Under 25' WHEN 25 THEN '25-34' WHEN 30 THEN '25-34'
            WHEN 35 THEN '35-44' WHEN 40 THEN '35-44' WHEN 45 THEN '45-54' WHEN 50 THEN '45-54'
            WHEN 55 THEN '55-64' WHEN 60 THEN '55-64' WHEN 65 THEN '65+' WHEN 70 THEN '65+'
            ELSE 'Unknown' END AS age_bracket,
       CASE WHEN occ = floor(occ) THEN CAST(occ AS INTEGER) END AS occupation,
       CASE WHEN fld = floor(fld) THEN CAST(fld AS INTEGER) END AS field_ba,
       CASE WHEN race = floor(race) THEN CAST(race AS INTEGER) END AS race_eth,
       coalesce(w, 1.0) AS weight, coalesce(status = 1, false) AS employed
FROM r
), d AS (SELECT DISTINCT * FROM h), waves AS (
  SELECT year, lead(year) OVER (ORDER BY year) AS next_year FROM (SELECT DISTINCT year FROM h)
), m AS (
  SELECT d.year, w.next_year, CASE d.sex WHEN 'F' THEN 'Women' ELSE 'Men' END AS sex, d.age_bracket, CAST(d.weight AS DECIMAL(38,10)) AS weight,
         CASE WHEN l.resp_id IS NULL THEN NULL WHEN l.employed AND l.occupation = 1 THEN 'stayed' WHEN l.employed THEN 'moved' ELSE 'none' END AS outcome
  FROM d JOIN waves w ON d.year = w.year LEFT JOIN d l ON l.resp_id = d.resp_id AND l.year = w.next_year
  WHERE d.employed AND d.occupation = 1 AND w.next_year IS NOT NULL AND d.sex IS NOT NULL AND d.age_bracket <> 'Unknown'
), s AS (
  SELECT year, next_year, sex, age_bracket, count(*) AS n, count(outcome) AS n_followed, CAST(sum(weight) FILTER (WHERE outcome IS NOT NULL) AS DOUBLE) AS w,
         CAST(coalesce(sum(weight) FILTER (WHERE outcome = 'stayed'), 0) AS DOUBLE) AS stayed,
         CAST(coalesce(sum(weight) FILTER (WHERE outcome = 'moved'), 0) AS DOUBLE) AS moved,
         CAST(coalesce(sum(weight) FILTER (WHERE outcome = 'none'), 0) AS DOUBLE) AS no_job
  FROM m GROUP BY ALL
)
SELECT year, next_year, sex, age_bracket, n, n_followed, CASE WHEN w > 0 THEN round_even(100.0 * stayed / w * 10, 0) / 10 END AS pct_stayed,
       CASE WHEN w > 0 THEN round_even(100.0 * moved / w * 10, 0) / 10 END AS pct_moved,
       CASE WHEN w > 0 THEN round_even(100.0 * no_job / w * 10, 0) / 10 END AS pct_not_employed
FROM s
