-- Sorted distinct delivered values of each coded graduate-survey variable per wave. A variable
-- resolves to the first of its columns (in alias order) that holds a value in the wave.
WITH long AS (
  UNPIVOT (SELECT wave, SEX, SEX_2023, GENDER, AGEGR, N2OCPRMG, NOCPRMG, NBAMEMG, RACETHM, LFSTAT
           FROM grad_survey)
  ON SEX, SEX_2023, GENDER, AGEGR, N2OCPRMG, NOCPRMG, NBAMEMG, RACETHM, LFSTAT
  INTO NAME col VALUE value
), aliases(variable, col, pos) AS (
  VALUES ('sex', 'SEX', 1), ('sex', 'SEX_2023', 2), ('sex', 'GENDER', 3), ('age_group', 'AGEGR', 1),
         ('occupation', 'N2OCPRMG', 1), ('occupation', 'NOCPRMG', 2), ('field_ba', 'NBAMEMG', 1),
         ('race_eth', 'RACETHM', 1), ('labor_status', 'LFSTAT', 1)
), waves AS (
  SELECT DISTINCT wave FROM grad_survey
), present AS (
  SELECT DISTINCT wave, col FROM long
), resolved AS (
  SELECT w.wave, a.variable, min_by(p.col, a.pos) AS col
  FROM waves w CROSS JOIN (SELECT DISTINCT variable FROM aliases) v
  JOIN aliases a ON a.variable = v.variable
  LEFT JOIN present p ON p.wave = w.wave AND p.col = a.col
  GROUP BY w.wave, a.variable
)
SELECT CAST(r.wave AS INTEGER) AS year, r.variable, CAST(count(DISTINCT l.value) AS BIGINT) AS n_distinct,
       coalesce(list_sort(list(DISTINCT l.value) FILTER (WHERE l.value IS NOT NULL)), []::VARCHAR[]) AS "values"
FROM resolved r LEFT JOIN long l ON l.wave = r.wave AND l.col = r.col
GROUP BY r.wave, r.variable
