-- Per enrolment wave, count columns that are empty in every row.
WITH r AS (
  SELECT * REPLACE (coalesce(CAST(year AS INTEGER), TRY_CAST(regexp_extract(source_file, '(\d{4})', 1) AS INTEGER)) AS year)
  FROM enrollment_wide
), c AS (
  SELECT year, count(*) AS n_rows, count(COLUMNS(lambda c: c LIKE '%\_v' ESCAPE '\')) FROM r GROUP BY year
), u AS (
  UNPIVOT c ON COLUMNS(lambda c: c LIKE '%\_v' ESCAPE '\') INTO NAME column_name VALUE nn
)
SELECT CAST(year AS INTEGER) AS year, column_name, CAST(n_rows AS BIGINT) AS n_rows FROM u WHERE nn = 0
