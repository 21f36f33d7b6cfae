-- Bachelor's totals per year and track as known at each month's end: the current state is built anew from all
-- rows delivered until then.
WITH delivered AS (
  SELECT unitid, year, regexp_replace(cipcode, '^\s+|\s+$', '', 'g') AS cipcode, majornum, awlevel, ctotalt, ctotalw, ctotalm,
         loaded_at, last_day(CAST(loaded_at AS DATE)) AS month FROM completions WHERE cipcode IS NOT NULL AND awlevel = 5
), months AS (
  SELECT DISTINCT month AS as_of FROM delivered
), cur AS (
  SELECT * FROM (
    SELECT d.*, m.as_of, row_number() OVER (PARTITION BY m.as_of, unitid, year, cipcode, majornum ORDER BY loaded_at DESC NULLS LAST,
           ctotalt DESC NULLS LAST, ctotalw DESC NULLS LAST, ctotalm DESC NULLS LAST) AS rn
    FROM delivered d JOIN months m ON d.month <= m.as_of) WHERE rn = 1
),
src AS (
  SELECT *, regexp_replace(cipcode, '^\s+|\s+$', '', 'g') AS code,
         split_part(regexp_replace(cipcode, '^\s+|\s+$', '', 'g'), '.', 1) AS head
  FROM cur WHERE cipcode IS NOT NULL
), fam AS (
  SELECT *, CASE WHEN length(head) < 2 THEN lpad(head, 2, '0') ELSE head END AS cip2 FROM src
), clean AS (
  SELECT CAST(unitid AS BIGINT) AS UNITID, cipcode AS CIPCODE, CAST(awlevel AS INTEGER) AS AWLEVEL,
         CAST(coalesce(ctotalt, 0) AS BIGINT) AS CTOTALT, CAST(coalesce(ctotalw, 0) AS BIGINT) AS CTOTALW,
         CAST(coalesce(ctotalm, 0) AS BIGINT) AS CTOTALM, cip2 AS CIP2,
         CASE awlevel WHEN 3 THEN 'Associate''s' WHEN 5 THEN 'Bachelor''s' WHEN 7 THEN 'Master''s' WHEN 17 THEN 'Doctorate' END AS award_label,
         code, CASE WHEN strpos(code, '.') > 0 THEN cip2 || '.' || substr(split_part(code, '.', 2), 1, 2) ELSE cip2 END AS cip4,
         CAST(year AS INTEGER) AS year, as_of, month
  FROM fam WHERE cip2 IN ('11', '14') AND awlevel IN (3, 5, 7, 17)
), tracked AS (
  SELECT UNITID, CIPCODE, AWLEVEL, CTOTALT, CTOTALW, CTOTALM, CIP2, award_label,
         CASE cip4 WHEN '11.07' THEN 'Computer Science' WHEN '11.10' THEN 'Cybersecurity'
              WHEN '11.04' THEN 'Information & Data Science' WHEN '11.01' THEN 'IT & General Computing'
              WHEN '11.08' THEN 'Software & Media Applications' WHEN '11.09' THEN 'Networking & Systems'
              WHEN '11.02' THEN 'Computer Programming' WHEN '11.03' THEN 'Other Computing'
              WHEN '11.05' THEN 'Other Computing' WHEN '11.06' THEN 'Other Computing'
              WHEN '11.99' THEN 'Other Computing' WHEN '14.09' THEN 'Computer Engineering'
              WHEN '14.10' THEN 'Electrical Engineering'
              ELSE CASE WHEN starts_with(code, '14') THEN 'Engineering (Other)' ELSE 'Other Computing' END END AS track,
         cip4, year, as_of, month
  FROM clean
), own AS (
  -- Only months that brought a delivery for the year and track.
  SELECT year, track, as_of, sum(CTOTALT) AS t, sum(CTOTALW) AS w, max(month) = as_of AS delivered FROM tracked GROUP BY year, track, as_of
)
SELECT year, track, as_of, CAST(t AS BIGINT) AS CTOTALT, CAST(w AS BIGINT) AS CTOTALW,
       CASE WHEN t <> 0 THEN round_even(100.0 * CAST(w AS DOUBLE) / CAST(t AS DOUBLE) * 10, 0) / 10 END AS pct_women,
       CAST(t - lag(t) OVER (PARTITION BY year, track ORDER BY as_of) AS BIGINT) AS change_total
FROM own WHERE delivered
