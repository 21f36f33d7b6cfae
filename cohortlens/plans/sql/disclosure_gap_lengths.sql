-- Per company: last reported year, last year, rows after the last report and the years between.
WITH d AS (
  SELECT company, year, lower(regexp_replace(reporting_status, '^\s+|\s+$', '', 'g')) = 'reported' AS rep
  FROM company_disclosures
), l AS (
  SELECT company, max(CASE WHEN rep THEN year END) AS last_rep, max(year) AS last_year FROM d GROUP BY company
)
SELECT l.company, CAST(l.last_rep AS INTEGER) AS last_reported_year, CAST(l.last_year AS INTEGER) AS last_year,
       CAST(count(*) FILTER (WHERE l.last_rep IS NULL OR d.year > l.last_rep) AS BIGINT) AS unreported_rows,
       CAST(l.last_year - l.last_rep AS INTEGER) AS years_without_report
FROM l JOIN d ON d.company = l.company
GROUP BY l.company, l.last_rep, l.last_year
