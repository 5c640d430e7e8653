-- Students in a higher band in 2017 than in 2016, per roster school and overlapping subgroup.
WITH demo AS (
  SELECT student_key, bool_or(coalesce(direct_cert_econ_dis = 'Y', false)) AS ed,
         bool_or(coalesce(english_learner = 'Y', false) OR coalesce(transitional_1 = 'Y', false)
                 OR coalesce(transitional_2 = 'Y', false)) AS el,
         bool_or(coalesce('Y' IN (p01, p02, p04, p05, p06, p07, p08, p09, p10, p11, p12, p13, p14,
                                  p15, p17, p18), false)) AS swd
  FROM student_demographics GROUP BY student_key),
tests AS (
  SELECT test_year, system, school, student_key, ethnic_origin,
         CASE WHEN subject IN ('Algebra I','Algebra II','Geometry','Integrated Math I','Integrated Math II','Integrated Math III') THEN 'Math'
              WHEN subject IN ('English I','English II','English III','RLA') THEN 'ELA'
              WHEN subject IN ('Biology I','Chemistry') THEN 'Science' ELSE subject END AS area,
         CASE performance_level WHEN 'Below' THEN 1 WHEN 'Approaching' THEN 2 WHEN 'On Track' THEN 3 WHEN 'Mastered' THEN 4 END AS level
  FROM student_tests WHERE student_key IS NOT NULL),
pools AS (
  SELECT r.system, r.school, CASE WHEN count(b.year) > 0 THEN 'HS' ELSE 'K8' END AS pool
  FROM roster r LEFT JOIN school_base b ON b.system = r.system AND b.school = r.school AND b.year = 2017
       AND b.subject = 'Graduation Rate' AND b.subgroup = 'All Students' AND b.grad_cohort >= 30
  GROUP BY r.system, r.school),
was AS (SELECT student_key, area, max(level) AS was FROM tests WHERE test_year = 2016 AND level IS NOT NULL GROUP BY ALL),
is_now AS (SELECT system, school, student_key, area, max(level) AS is_now FROM tests WHERE test_year = 2017 AND level IS NOT NULL GROUP BY ALL),
origins AS (SELECT system, school, student_key, list(DISTINCT ethnic_origin) AS o FROM tests WHERE test_year = 2017 GROUP BY ALL),
fanned AS (
  SELECT system, school, is_now > was AS up, unnest(list_filter([
           'All Students',
           CASE WHEN list_contains(o, 'B') THEN 'Black' END,
           CASE WHEN list_contains(o, 'H') THEN 'Hispanic' END,
           CASE WHEN list_contains(o, 'N') THEN 'Native American' END,
           CASE WHEN list_contains(o, 'P') THEN 'Hawaiian/Pacific Islander' END,
           CASE WHEN list_contains(o, 'A') THEN 'Asian' END,
           CASE WHEN list_contains(o, 'W') THEN 'White' END,
           CASE WHEN list_has_any(o, ['B', 'H', 'N']) THEN 'Black/Hispanic/Native American' END,
           CASE WHEN ed THEN 'Economically Disadvantaged' END,
           CASE WHEN el THEN 'English Learners' END,
           CASE WHEN swd THEN 'Students with Disabilities' END,
           CASE WHEN list_has_any(o, ['B', 'H', 'N']) OR ed OR el OR swd THEN 'Super Subgroup' END
         ], lambda x: x IS NOT NULL)) AS subgroup
  FROM is_now JOIN was USING (student_key, area) JOIN origins USING (system, school, student_key) LEFT JOIN demo USING (student_key)),
rates AS (
  SELECT system, school, subgroup, pool, count(*) AS n_matched, count(*) FILTER (up) AS n_moved_up,
         ((2000 * count(*) FILTER (up) + count(*)) // (2 * count(*))) / 10.0 AS pct_moved_up
  FROM fanned JOIN pools USING (system, school) GROUP BY system, school, subgroup, pool),
ranked AS (
  SELECT r.*, CASE WHEN n_matched >= 30 THEN (
           SELECT ((2000 * count(*) FILTER (p.pct_moved_up <= r.pct_moved_up) + count(*)) // nullif(2 * count(*), 0)) / 10.0
           FROM rates p WHERE p.pool = r.pool AND p.subgroup = r.subgroup AND p.n_matched >= 30) END AS pctile
  FROM rates r)
SELECT system, school, subgroup, pool, n_matched, n_moved_up, pct_moved_up, pctile,
       CASE WHEN pctile >= 80 THEN 'A' WHEN pctile >= 60 THEN 'B' WHEN pctile >= 40 THEN 'C'
            WHEN pctile >= 20 THEN 'D' WHEN pctile IS NOT NULL THEN 'F' END AS grade_growth
FROM ranked
