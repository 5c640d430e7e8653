-- Tenure-weighted exit rate of English learners per school and subgroup, with its letter.
WITH cur AS (
  SELECT TRY_CAST(substr(district_code, 3) AS BIGINT) AS system, school_code AS school, student_id,
         grade, time_in_program,
         coalesce(race_black = 'Y', false) AS black, coalesce(ethnicity_hispanic = 'H', false) AS hispanic,
         coalesce(race_native = 'Y', false) AS native, coalesce(race_pacific = 'Y', false) AS pacific,
         coalesce(race_asian = 'Y', false) AS asian, coalesce(race_white = 'Y', false) AS white,
         coalesce(iep_status = 'Y', false) AS swd,
         TRY_CAST(trim(literacy_level) AS DECIMAL(18, 6)) AS literacy,
         TRY_CAST(trim(composite_level) AS DECIMAL(18, 6)) AS composite
  FROM elpa_results WHERE test_year = 2017 AND student_id IS NOT NULL),
scored AS (SELECT * FROM cur WHERE literacy IS NOT NULL OR composite IS NOT NULL),
marked AS (
  SELECT *, max(composite) OVER w AS top,
         count(*) FILTER (WHERE composite IS NULL) OVER w AS gaps
  FROM scored WINDOW w AS (PARTITION BY system, school, student_id)),
prior AS (
  SELECT student_id,
         CASE WHEN count(*) FILTER (WHERE c IS NULL) = 0 THEN max(c) END AS composite_prior
  FROM (SELECT student_id, TRY_CAST(trim(composite_level) AS DECIMAL(18, 6)) AS c
        FROM elpa_results WHERE test_year = 2016 AND student_id IS NOT NULL)
  GROUP BY student_id),
econ AS (
  SELECT student_key AS student_id, bool_or(coalesce(direct_cert_econ_dis = 'Y', false)) AS ed
  FROM student_demographics GROUP BY student_key),
recs AS (
  SELECT m.*, p.composite_prior, coalesce(e.ed, false) AS ed,
         CASE WHEN time_in_program IN ('<1', '0.1', '0.3', '0.5', '0.7', '3m', '8M') THEN 0
              WHEN time_in_program IN ('1y', '1+') THEN 1 WHEN time_in_program IN ('2y', '2Y', '2+') THEN 2
              WHEN time_in_program IN ('3y', '3+') THEN 3 WHEN time_in_program IN ('4y', '4+') THEN 4
              WHEN time_in_program IN ('5y', '5+') THEN 5 WHEN time_in_program = '6y' THEN 6
              WHEN time_in_program = '7y' THEN 7 WHEN time_in_program = '8y' THEN 8
              WHEN time_in_program = '  ' THEN grade END AS years
  FROM marked m LEFT JOIN prior p USING (student_id) LEFT JOIN econ e USING (student_id)
  WHERE m.gaps > 0 OR m.composite = m.top),
fanned AS (
  SELECT r.*, g.subgroup FROM recs r,
    (VALUES ('All Students'), ('English Learners'), ('Economically Disadvantaged'),
            ('Students with Disabilities'), ('Black/Hispanic/Native American'), ('Black'),
            ('Hispanic'), ('Native American'), ('Hawaiian/Pacific Islander'), ('Asian'), ('White')) AS g(subgroup)
  WHERE CASE g.subgroup WHEN 'All Students' THEN true WHEN 'English Learners' THEN true
          WHEN 'Economically Disadvantaged' THEN ed WHEN 'Students with Disabilities' THEN swd
          WHEN 'Black/Hispanic/Native American' THEN black OR hispanic OR native
          WHEN 'Black' THEN black WHEN 'Hispanic' THEN hispanic WHEN 'Native American' THEN native
          WHEN 'Hawaiian/Pacific Islander' THEN pacific WHEN 'Asian' THEN asian WHEN 'White' THEN white END),
agg AS (
  SELECT system, school, subgroup,
         count(*) FILTER (WHERE literacy IS NOT NULL AND composite IS NOT NULL) AS valid_tests,
         count(*) FILTER (WHERE literacy >= 5.0 AND composite >= 5.0) AS exit_count,
         sum(CASE WHEN years IS NULL OR years >= 5 THEN 12 WHEN years = 0 THEN 2 WHEN years = 1 THEN 4
                  WHEN years = 2 THEN 6 WHEN years = 3 THEN 8 ELSE 10 END) AS d10
  FROM fanned GROUP BY system, school, subgroup),
pct AS (
  SELECT *, CASE WHEN valid_tests >= 10 THEN ((20000 * exit_count + d10) // (2 * d10)) / 10.0 END AS exit_percent
  FROM agg)
SELECT system, school, subgroup, valid_tests, exit_count, d10 / 10.0 AS exit_denom,
       exit_percent,
       CASE WHEN exit_percent IS NULL THEN NULL WHEN exit_percent >= 36 THEN 'A' WHEN exit_percent >= 24 THEN 'B'
            WHEN exit_percent >= 12 THEN 'C' WHEN exit_percent >= 6 THEN 'D' ELSE 'F' END AS grade_exit
FROM pct
