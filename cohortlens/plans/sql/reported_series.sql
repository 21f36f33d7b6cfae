-- Published points per company and measure whose status is reported.
WITH d AS (SELECT *, lower(regexp_replace(reporting_status, '^\s+|\s+$', '', 'g')) AS status FROM company_disclosures)
SELECT company, 'technical' AS measure, CAST(year AS INTEGER) AS year, women_technical_pct AS value
FROM d WHERE status = 'reported' AND women_technical_pct IS NOT NULL
UNION ALL
SELECT company, 'overall', CAST(year AS INTEGER), women_overall_pct
FROM d WHERE status = 'reported' AND women_overall_pct IS NOT NULL
