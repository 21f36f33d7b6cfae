-- Year-ordered share series of the chart tracks (bachelor's) and chart occupations; nulls kept.
WITH tt AS (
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
  SELECT year, track, award_label, CAST(sum(CTOTALT) AS BIGINT) AS CTOTALT, CAST(sum(CTOTALW) AS BIGINT) AS CTOTALW, CAST(sum(CTOTALM) AS BIGINT) AS CTOTALM, CASE WHEN sum(CTOTALT) <> 0 THEN round_even(100.0 * CAST(sum(CTOTALW) AS DOUBLE) / CAST(sum(CTOTALT) AS DOUBLE) * 10, 0) / 10 END AS pct_women
  FROM tracked GROUP BY year, track, award_label
), os_ AS (
  WITH g AS (
    SELECT source_file, sheet, row_idx, cells,
           CAST(regexp_extract(source_file, '(\d{4})', 1) AS INTEGER) AS year,
           lower(regexp_replace(cells[1], '^\s+|\s+$', '', 'g')) AS lbl,
           regexp_replace(cells[1], '^\s+|\s+$', '', 'g') AS occupation_full
    FROM occupation_grid
  ), m AS (
    SELECT *, CASE
        WHEN contains(lbl, 'computer and mathematical') THEN 'CS & Math (all)'
        WHEN contains(lbl, 'computer and information systems managers') THEN 'CS Managers'
        WHEN contains(lbl, 'software developers') THEN 'Software Developers'
        WHEN contains(lbl, 'information security analysts') THEN 'Information Security Analysts'
        WHEN contains(lbl, 'computer systems analysts') THEN 'Computer Systems Analysts'
        WHEN contains(lbl, 'computer programmers') THEN 'Computer Programmers'
        WHEN contains(lbl, 'database administrators') THEN 'Database Administrators'
        WHEN contains(lbl, 'network and computer systems administrators') THEN 'Network & Systems Admins'
        WHEN contains(lbl, 'computer network architects') THEN 'Computer Network Architects'
        WHEN contains(lbl, 'computer support specialists') THEN 'Computer Support Specialists'
        WHEN contains(lbl, 'computer hardware engineers') THEN 'Computer Hardware Engineers' END AS occupation FROM g
  ), sx AS (
    SELECT year, occupation, occupation_full, row_idx AS share_row,
           CASE WHEN regexp_full_match(regexp_replace(cells[2], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_replace(cells[2], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS total_employed_k, CASE WHEN regexp_full_match(regexp_replace(cells[3], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_replace(cells[3], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS pct_women
    FROM m WHERE sheet = 'cpsaat11' AND occupation IS NOT NULL
  ), ag AS (
    SELECT m.year, m.occupation, m.row_idx AS age_row, b.age_bracket, b.pos,
           CASE WHEN regexp_full_match(regexp_replace(m.cells[b.pos + 1], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(regexp_replace(m.cells[b.pos + 1], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS count_k
    FROM m, (VALUES (1, 'total'), (2, 'age_16_19'), (3, 'age_20_24'), (4, 'age_25_34'), (5, 'age_35_44'),
                    (6, 'age_45_54'), (7, 'age_55_64'), (8, 'age_65_plus')) b(pos, age_bracket)
    WHERE m.sheet = 'cpsaat11b' AND m.occupation IS NOT NULL
  ), al AS (
    SELECT ag.year, ag.occupation, ag.age_bracket, ag.count_k, sx.pct_women, sx.total_employed_k,
           round_even(ag.count_k * (sx.pct_women / 100) * 10, 0) / 10 AS women_count_k_approx,
           'women_count estimated from occupation-level pct_women × age_bracket_total' AS data_note,
           ag.age_row, sx.share_row
    FROM ag LEFT JOIN sx ON sx.year = ag.year AND sx.occupation = ag.occupation
  )
  SELECT year, occupation, occupation_full, total_employed_k, pct_women,
         round_even((100 - pct_women) * 10, 0) / 10 AS pct_men FROM sx
)
SELECT 'track' AS kind, track AS series, year, pct_women AS value FROM tt
WHERE award_label = 'Bachelor''s'
  AND track IN ('Computer Science', 'Cybersecurity', 'Computer Engineering', 'Electrical Engineering',
                'Information & Data Science', 'IT & General Computing')
UNION ALL
SELECT 'occupation', occupation, year, pct_women FROM os_
WHERE occupation IN ('Software Developers', 'CS & Math (all)', 'Computer Systems Analysts',
                     'Database Administrators', 'Information Security Analysts', 'Computer Programmers',
                     'Network & Systems Admins')
