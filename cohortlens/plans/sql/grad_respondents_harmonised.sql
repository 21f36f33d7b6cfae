-- Graduate respondents with one schema: resolved sex, age band, integer codes, weight and salary.
WITH r AS (
  SELECT resp_id, wave AS year,
         upper(regexp_replace(coalesce(SEX, SEX_2023, GENDER), '^\s+|\s+$', '', 'g')) AS s,
         TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(AGEGR, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN regexp_replace(AGEGR, '^\s+|\s+$', '', 'g') END AS DOUBLE) AS age_code,
         TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(coalesce(N2OCPRMG, NOCPRMG), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN regexp_replace(coalesce(N2OCPRMG, NOCPRMG), '^\s+|\s+$', '', 'g') END AS DOUBLE) AS occ,
         TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(NBAMEMG, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN regexp_replace(NBAMEMG, '^\s+|\s+$', '', 'g') END AS DOUBLE) AS fld,
         TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(RACETHM, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN regexp_replace(RACETHM, '^\s+|\s+$', '', 'g') END AS DOUBLE) AS race,
         TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(WTSURVY, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN regexp_replace(WTSURVY, '^\s+|\s+$', '', 'g') END AS DOUBLE) AS w,
         TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(SALARY, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN regexp_replace(SALARY, '^\s+|\s+$', '', 'g') END AS DOUBLE) AS salary
  FROM grad_survey
)
SELECT CAST(resp_id AS BIGINT) AS resp_id, CAST(year AS INTEGER) AS year,
       CASE WHEN s IN ('F', '2') THEN 'F' WHEN s IN ('M', '1') THEN 'M' END AS sex,
       CASE age_code WHEN 20 THEN 'Under 25' WHEN 25 THEN '25-34' WHEN 30 THEN '25-34'
            WHEN 35 THEN '35-44' WHEN 40 THEN '35-44' WHEN 45 THEN '45-54' WHEN 50 THEN '45-54'
            WHEN 55 THEN '55-64' WHEN 60 THEN '55-64' WHEN 65 THEN '65+' WHEN 70 THEN '65+'
            ELSE 'Unknown' END AS age_bracket,
       CASE WHEN occ = floor(occ) THEN CAST(occ AS INTEGER) END AS occupation,
       CASE WHEN fld = floor(fld) THEN CAST(fld AS INTEGER) END AS field_ba,
       CASE WHEN race = floor(race) THEN CAST(race AS INTEGER) END AS race_eth,
       coalesce(w, 1.0) AS weight, salary
FROM r
