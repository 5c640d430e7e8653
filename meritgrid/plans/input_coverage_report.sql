-- For every school of any 2017 input, the roster or the Title I list: what holds it.
WITH base AS (SELECT system, school, count(*) AS n FROM school_base WHERE year = 2017 GROUP BY ALL),
growth AS (SELECT system, school, count(*) AS n FROM growth_estimates WHERE year = 2017 GROUP BY ALL),
spells AS (SELECT district_no AS system, school_no AS school, count(*) AS n FROM attendance_spells WHERE school_year = 2017 GROUP BY ALL),
elpa AS (
  SELECT TRY_CAST(substr(district_code, 3) AS BIGINT) AS system, school_code AS school, count(*) AS n
  FROM elpa_results WHERE test_year = 2017 AND TRY_CAST(substr(district_code, 3) AS BIGINT) IS NOT NULL GROUP BY ALL),
calendars AS (SELECT DISTINCT district_no AS system, school_no AS school FROM school_calendars WHERE school_year = 2017),
title AS (
  SELECT DISTINCT TRY_CAST(split_part(trim(school_code), '-', 1) AS BIGINT) AS system,
         TRY_CAST(split_part(trim(school_code), '-', 2) AS BIGINT) AS school
  FROM title_one_schools WHERE regexp_full_match(trim(school_code), '\d+-\d+')),
schools AS (
  SELECT system, school FROM roster UNION SELECT system, school FROM base UNION SELECT system, school FROM growth
  UNION SELECT system, school FROM spells UNION SELECT system, school FROM elpa
  UNION SELECT system, school FROM calendars UNION SELECT system, school FROM title)
SELECT s.system, s.school, r.school IS NOT NULL AS in_roster, coalesce(base.n, 0) AS n_school_base,
       coalesce(growth.n, 0) AS n_growth_estimates, coalesce(spells.n, 0) AS n_attendance_spells,
       coalesce(elpa.n, 0) AS n_elpa_results, calendars.school IS NOT NULL AS has_calendar, title.school IS NOT NULL AS title_one
FROM schools s LEFT JOIN roster r USING (system, school) LEFT JOIN base USING (system, school)
LEFT JOIN growth USING (system, school) LEFT JOIN spells USING (system, school) LEFT JOIN elpa USING (system, school)
LEFT JOIN calendars USING (system, school) LEFT JOIN title USING (system, school)
