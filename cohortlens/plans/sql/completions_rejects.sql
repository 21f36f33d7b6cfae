-- Completion rows unusable for the national tables, with the first failing reason.
WITH r AS (
  SELECT *, regexp_replace(cipcode, '^\s+|\s+$', '', 'g') AS code FROM completions
)
SELECT unitid, year, cipcode, majornum, awlevel, ctotalt, ctotalw, ctotalm, loaded_at, reason FROM (
  SELECT *, CASE
    WHEN cipcode IS NULL OR code = '' THEN 'missing_cipcode'
    WHEN code = '99' THEN 'total_row'
    WHEN NOT regexp_full_match(code, '[0-9]+(\.[0-9]+)?') THEN 'bad_cipcode'
    WHEN ctotalt IS NULL THEN 'missing_total'
    WHEN coalesce(ctotalt < 0, false) OR coalesce(ctotalw < 0, false) OR coalesce(ctotalm < 0, false) THEN 'negative_count'
    WHEN ctotalw IS NOT NULL AND ctotalm IS NOT NULL AND ctotalw + ctotalm <> ctotalt THEN 'sum_mismatch'
  END AS reason FROM r
) WHERE reason IS NOT NULL
