-- Dense age profile per occupation and year with the peak band marked.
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
, keys AS (SELECT DISTINCT year, occupation FROM al WHERE age_bracket <> 'total')
, dense AS (
  SELECT k.year, k.occupation, b.age_bracket, b.ordinal, b.age_label
  FROM keys k, (VALUES ('age_16_19', 1, '16-19'), ('age_20_24', 2, '20-24'), ('age_25_34', 3, '25-34'),
                       ('age_35_44', 4, '35-44'), ('age_45_54', 5, '45-54'), ('age_55_64', 6, '55-64'),
                       ('age_65_plus', 7, '65+')) b(age_bracket, ordinal, age_label)
), p AS (
  SELECT d.year, d.occupation, d.age_bracket, CAST(d.ordinal AS INTEGER) AS ordinal, d.age_label, a.count_k,
         a.women_count_k_approx, a.count_k - a.women_count_k_approx AS men_count_k_approx,
         a.age_row, a.share_row,
         row_number() OVER (PARTITION BY d.year, d.occupation
                            ORDER BY a.women_count_k_approx DESC NULLS LAST, d.ordinal) = 1
           AND a.women_count_k_approx IS NOT NULL AS is_peak
  FROM dense d LEFT JOIN al a ON a.year = d.year AND a.occupation = d.occupation AND a.age_bracket = d.age_bracket
)
SELECT year, occupation, age_bracket, ordinal, age_label, count_k, women_count_k_approx, men_count_k_approx, is_peak FROM p
