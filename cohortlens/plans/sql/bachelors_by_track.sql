-- Bachelor's completions per year and named track.
WITH src AS (
  SELECT *, regexp_replace(cipcode, '^\s+|\s+$', '', 'g') AS code,
         split_part(regexp_replace(cipcode, '^\s+|\s+$', '', 'g'), '.', 1) AS head
  FROM completions WHERE cipcode IS NOT NULL
), fam AS (
  SELECT *, CASE WHEN length(head) < 2 THEN lpad(head, 2, '0') ELSE head END AS cip2 FROM src
), clean AS (
  SELECT CAST(unitid AS BIGINT) AS UNITID, cipcode AS CIPCODE, CAST(awlevel AS INTEGER) AS AWLEVEL,
         CAST(coalesce(ctotalt, 0) AS BIGINT) AS CTOTALT, CAST(coalesce(ctotalw, 0) AS BIGINT) AS CTOTALW,
         CAST(coalesce(ctotalm, 0) AS BIGINT) AS CTOTALM, cip2 AS CIP2,
         CASE awlevel WHEN 3 THEN 'Associate''s' WHEN 5 THEN 'Bachelor''s' WHEN 7 THEN 'Master''s' WHEN 17 THEN 'Doctorate' END AS award_label,
         code, CASE WHEN strpos(code, '.') > 0 THEN cip2 || '.' || substr(split_part(code, '.', 2), 1, 2) ELSE cip2 END AS cip4,
         CAST(year AS INTEGER) AS year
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
         cip4, year
  FROM clean
)
SELECT year, track, cip4, AWLEVEL, award_label, CAST(sum(CTOTALT) AS BIGINT) AS CTOTALT, CAST(sum(CTOTALW) AS BIGINT) AS CTOTALW, CAST(sum(CTOTALM) AS BIGINT) AS CTOTALM, CASE WHEN sum(CTOTALT) <> 0 THEN round_even(100.0 * CAST(sum(CTOTALW) AS DOUBLE) / CAST(sum(CTOTALT) AS DOUBLE) * 10, 0) / 10 END AS pct_women
FROM tracked WHERE AWLEVEL = 5 AND track IN ('Computer Science', 'Cybersecurity', 'Information & Data Science', 'IT & General Computing', 'Software & Media Applications', 'Networking & Systems', 'Computer Programming', 'Computer Engineering') GROUP BY year, track, cip4, AWLEVEL, award_label
