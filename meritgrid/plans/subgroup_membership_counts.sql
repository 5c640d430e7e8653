-- Distinct enrolled students per school, year and overlapping subgroup (any grade).
WITH students AS (
  SELECT school_year, district_no, school_no, student_key,
         bool_or(coalesce(ethnic_origin = 'B', false)) AS b, bool_or(coalesce(ethnic_origin = 'H', false)) AS h,
         bool_or(coalesce(ethnic_origin = 'N', false)) AS n, bool_or(coalesce(ethnic_origin = 'P', false)) AS p,
         bool_or(coalesce(ethnic_origin = 'A', false)) AS a, bool_or(coalesce(ethnic_origin = 'W', false)) AS w
  FROM attendance_spells WHERE student_key IS NOT NULL
  GROUP BY school_year, district_no, school_no, student_key),
demo AS (
  SELECT student_key,
         bool_or(coalesce(direct_cert_econ_dis = 'Y', false)) AS ed,
         bool_or(coalesce(english_learner = 'Y', false) OR coalesce(transitional_1 = 'Y', false)
                 OR coalesce(transitional_2 = 'Y', false)) AS el,
         bool_or(coalesce('Y' IN (p01, p02, p04, p05, p06, p07, p08, p09, p10, p11, p12, p13, p14,
                                  p15, p17, p18), false)) AS swd
  FROM student_demographics GROUP BY student_key),
flagged AS (
  SELECT s.*, coalesce(d.ed, false) AS ed, coalesce(d.el, false) AS el, coalesce(d.swd, false) AS swd
  FROM students s LEFT JOIN demo d USING (student_key))
SELECT school_year, district_no AS system, school_no AS school, g.subgroup, count(*) AS n_students
FROM flagged,
     (VALUES ('All Students'), ('Black'), ('Hispanic'), ('Native American'),
             ('Hawaiian/Pacific Islander'), ('Asian'), ('White'),
             ('Black/Hispanic/Native American'), ('Economically Disadvantaged'),
             ('English Learners'), ('Students with Disabilities')) AS g(subgroup)
WHERE CASE g.subgroup
        WHEN 'All Students' THEN true WHEN 'Black' THEN b WHEN 'Hispanic' THEN h
        WHEN 'Native American' THEN n WHEN 'Hawaiian/Pacific Islander' THEN p
        WHEN 'Asian' THEN a WHEN 'White' THEN w
        WHEN 'Black/Hispanic/Native American' THEN b OR h OR n
        WHEN 'Economically Disadvantaged' THEN ed WHEN 'English Learners' THEN el
        WHEN 'Students with Disabilities' THEN swd END
GROUP BY school_year, district_no, school_no, g.subgroup
