-- Programme keys delivered more than once: deliveries, distinct versions, and the
-- earliest and current delivery (largest loaded_at, then larger counts; nulls lowest).
WITH src AS (
  SELECT unitid, year, regexp_replace(cipcode, '^\s+|\s+$', '', 'g') AS cipcode, majornum, awlevel,
         ctotalt, ctotalw, ctotalm, loaded_at
  FROM completions WHERE cipcode IS NOT NULL
), ranked AS (
  SELECT *,
         count(*) OVER k AS n_deliveries,
         row_number() OVER (k ORDER BY loaded_at ASC NULLS FIRST, ctotalt ASC NULLS FIRST,
                                       ctotalw ASC NULLS FIRST, ctotalm ASC NULLS FIRST) AS first_rank,
         row_number() OVER (k ORDER BY loaded_at DESC NULLS LAST, ctotalt DESC NULLS LAST,
                                       ctotalw DESC NULLS LAST, ctotalm DESC NULLS LAST) AS last_rank
  FROM src
  WINDOW k AS (PARTITION BY unitid, year, cipcode, majornum, awlevel)
), versions AS (
  SELECT unitid, year, cipcode, majornum, awlevel,
         count(DISTINCT (coalesce(CAST(loaded_at AS VARCHAR), '~'), coalesce(CAST(ctotalt AS VARCHAR), '~'),
                         coalesce(CAST(ctotalw AS VARCHAR), '~'), coalesce(CAST(ctotalm AS VARCHAR), '~')))
           AS n_versions
  FROM src GROUP BY unitid, year, cipcode, majornum, awlevel
)
SELECT f.unitid, f.year, f.cipcode, f.majornum, f.awlevel, f.n_deliveries, v.n_versions,
       f.loaded_at AS first_loaded_at, c.loaded_at AS last_loaded_at,
       f.ctotalt AS first_ctotalt, c.ctotalt AS current_ctotalt, c.ctotalt - f.ctotalt AS change_ctotalt
FROM ranked f
JOIN ranked c ON f.unitid = c.unitid AND f.year = c.year AND f.cipcode = c.cipcode
             AND f.majornum = c.majornum AND f.awlevel = c.awlevel AND c.last_rank = 1
JOIN versions v ON f.unitid = v.unitid AND f.year = v.year AND f.cipcode = v.cipcode
               AND f.majornum = v.majornum AND f.awlevel = v.awlevel
WHERE f.first_rank = 1 AND f.n_deliveries > 1
