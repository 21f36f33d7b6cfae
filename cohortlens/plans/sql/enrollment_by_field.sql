-- Graduate enrolment per field and year: summed counts, institutions, shares, label.
WITH r AS (
  SELECT * REPLACE (coalesce(CAST(year AS INTEGER), TRY_CAST(regexp_extract(source_file, '(\d{4})', 1) AS INTEGER)) AS year)
  FROM enrollment_wide WHERE gss_code IS NOT NULL
), s AS (
  SELECT gss_code, year, count(institution_id) AS n_institutions,
         coalesce(sum(COLUMNS(lambda c: c LIKE '%\_v' ESCAPE '\')), 0) 
  FROM r GROUP BY gss_code, year
), f AS (
  SELECT CAST(gss_code AS INTEGER) AS gss_code, CAST(year AS INTEGER) AS year, CAST(n_institutions AS BIGINT) AS n_institutions,
         CAST(ft_wmen_all_races_v AS DOUBLE) AS ft_wmen_all_races_v, CAST(ft_tot_all_races_v AS DOUBLE) AS ft_tot_all_races_v,
         CASE WHEN ft_tot_all_races_v <> 0 THEN round_even(100.0 * ft_wmen_all_races_v / ft_tot_all_races_v * 10, 0) / 10 END AS pct_women_all_grad,
         CASE WHEN ma_ft_tot_all_races_v <> 0 THEN round_even(100.0 * ma_ft_wmen_all_races_v / ma_ft_tot_all_races_v * 10, 0) / 10 END AS pct_women_masters,
         CASE WHEN dr_ft_tot_all_races_v <> 0 THEN round_even(100.0 * dr_ft_wmen_all_races_v / dr_ft_tot_all_races_v * 10, 0) / 10 END AS pct_women_doctoral,
         CASE WHEN ft_frst_tot_all_races_v <> 0 THEN round_even(100.0 * ft_frst_wmen_all_races_v / ft_frst_tot_all_races_v * 10, 0) / 10 END AS pct_women_first_time,
         CASE gss_code WHEN 106 THEN 'Computer science' WHEN 118 THEN 'Computer engineering'
              WHEN 119 THEN 'Electrical engineering' WHEN 712 THEN 'Mathematics' WHEN 723 THEN 'Statistics'
              WHEN 803 THEN 'Chemistry' WHEN 804 THEN 'Physics' WHEN 102 THEN 'Biochemistry'
              WHEN 410 THEN 'Psychology' WHEN 414 THEN 'Sociology' ELSE 'Other' END AS field_label,
         COLUMNS(lambda c: c LIKE '%\_v' ESCAPE '\' AND c NOT IN ('ft_wmen_all_races_v', 'ft_tot_all_races_v'))
  FROM s
)
SELECT * FROM f
