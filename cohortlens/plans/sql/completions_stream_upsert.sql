-- Current state after streaming every completion delivery.
SELECT unitid, year, cipcode, majornum, awlevel, ctotalt, ctotalw, ctotalm, loaded_at FROM (
  SELECT unitid, year, regexp_replace(cipcode, '^\s+|\s+$', '', 'g') AS cipcode, majornum, awlevel,
         ctotalt, ctotalw, ctotalm, loaded_at,
         row_number() OVER (PARTITION BY unitid, year, regexp_replace(cipcode, '^\s+|\s+$', '', 'g'), majornum, awlevel
                            ORDER BY loaded_at DESC NULLS LAST, ctotalt DESC NULLS LAST,
                                     ctotalw DESC NULLS LAST, ctotalm DESC NULLS LAST) AS rn
  FROM completions WHERE cipcode IS NOT NULL
) WHERE rn = 1
