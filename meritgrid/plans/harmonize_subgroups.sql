-- Test-file rows with canonical subgroup labels; rows of unused labels dropped.
SELECT * FROM (
  SELECT year, system, school, subject, grade,
         CASE subgroup
           WHEN 'All Students' THEN 'All Students'
           WHEN 'Black/Hispanic/Native American' THEN 'Black/Hispanic/Native American'
           WHEN 'Economically Disadvantaged' THEN 'Economically Disadvantaged'
           WHEN 'Students with Disabilities' THEN 'Students with Disabilities'
           WHEN 'Super Subgroup' THEN 'Super Subgroup'
           WHEN 'Hispanic' THEN 'Hispanic' WHEN 'Asian' THEN 'Asian' WHEN 'White' THEN 'White'
           WHEN 'Black or African American' THEN 'Black'
           WHEN 'English Language Learners with T1/T2' THEN 'English Learners'
           WHEN 'English Learners with T1/T2' THEN 'English Learners'
           WHEN 'American Indian or Alaska Native' THEN 'Native American'
           WHEN 'Native Hawaiian or Other Pacific Islander' THEN 'Hawaiian/Pacific Islander' END AS subgroup,
         valid_tests, n_on_track, n_mastered
  FROM school_base) WHERE subgroup IS NOT NULL
