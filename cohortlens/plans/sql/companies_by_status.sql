-- Number of companies continuing and stopped in 2025.
WITH d AS (
  SELECT *, lower(regexp_replace(reporting_status, '^\s+|\s+$', '', 'g')) AS status,
         max(CASE WHEN lower(regexp_replace(reporting_status, '^\s+|\s+$', '', 'g')) = 'reported' THEN year END)
           OVER (PARTITION BY company) AS last_rep
  FROM company_disclosures
), a AS (
  SELECT company,
         max(CASE WHEN year = 2025 THEN status END) AS s2025,
         arg_max(women_overall_pct, year) FILTER (WHERE women_overall_pct IS NOT NULL) AS last_overall,
         arg_max(women_technical_pct, year) FILTER (WHERE women_technical_pct IS NOT NULL) AS last_technical,
         max(last_rep) AS last_reported_year,
         -- a struct keeps the values of the last reported row even when they are null
         arg_max({'o': women_overall_pct, 't': women_technical_pct}, year) FILTER (WHERE status = 'reported') AS rep,
         min(year) FILTER (WHERE status <> 'reported' AND year > last_rep) AS first_gap_year,
         max(women_technical_pct) FILTER (WHERE year = 2025 AND status <> 'reported') AS own_2025
  FROM d GROUP BY company
), s AS (
  SELECT company, CASE WHEN s2025 = 'still_reporting' THEN 'Continuing' ELSE 'Stopped' END AS status_2025,
         last_overall, last_technical, CAST(last_reported_year AS INTEGER) AS last_reported_year,
         rep.o AS last_reported_overall, rep.t AS last_reported_technical, CAST(first_gap_year AS INTEGER) AS first_gap_year,
         coalesce(own_2025, rep.t) AS carried_technical_2025
  FROM a
)
SELECT status_2025, CAST(count(*) AS BIGINT) AS n_companies FROM s GROUP BY status_2025
