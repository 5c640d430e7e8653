-- Whether each school meets 95% participation in every measurable subgroup.
WITH base AS (
  SELECT year, system, school, subject, grade, subgroup,
         max(enrolled) AS enrolled, max(tested) AS tested, max(valid_tests) AS valid_tests,
         max(n_below) AS n_below, max(n_approaching) AS n_approaching,
         max(n_on_track) AS n_on_track, max(n_mastered) AS n_mastered,
         max(grad_cohort) AS grad_cohort, max(grad_count) AS grad_count,
         max(n_ready_grad) AS n_ready_grad, max(n_21_and_above) AS n_21_and_above
  FROM school_base GROUP BY year, system, school, subject, grade, subgroup),
cells AS (
  SELECT system, school, label AS subgroup, subject,
         CASE WHEN sum(coalesce(enrolled, 0)) < 30 THEN 0 ELSE sum(coalesce(enrolled, 0)) END AS enrolled,
         CASE WHEN sum(coalesce(enrolled, 0)) < 30 THEN 0 ELSE sum(coalesce(tested, 0)) END AS tested
  FROM (SELECT b.*, CASE subgroup WHEN 'All Students' THEN 'All Students'
                      WHEN 'Black/Hispanic/Native American' THEN 'Black/Hispanic/Native American'
                      WHEN 'Economically Disadvantaged' THEN 'Economically Disadvantaged'
                      WHEN 'Students with Disabilities' THEN 'Students with Disabilities'
                      WHEN 'Super Subgroup' THEN 'Super Subgroup'
                      WHEN 'English Learners with T1/T2' THEN 'English Learners' END AS label
        FROM base b JOIN roster r USING (system, school)
        WHERE b.year = 2017 AND b.grade IN ('3','4','5','6','7','8','9','10','11','12')
          AND b.subject IN ('Math','ELA','Science','Algebra I','Algebra II','Geometry','Integrated Math I',
                            'Integrated Math II','Integrated Math III','English I','English II','English III',
                            'Biology I','Chemistry'))
  WHERE label IS NOT NULL GROUP BY system, school, label, subject),
part AS (
  SELECT system, school, subgroup, CAST(sum(enrolled) AS BIGINT) AS enrolled, CAST(sum(tested) AS BIGINT) AS tested,
         CASE WHEN sum(enrolled) > 0 THEN CAST((200 * sum(tested) + sum(enrolled)) // (2 * sum(enrolled)) AS DOUBLE) END
           AS participation_rate
  FROM cells GROUP BY system, school, subgroup)
SELECT system, school, count(participation_rate) AS n_subgroups_measured,
       min(CASE WHEN participation_rate IS NULL THEN NULL WHEN participation_rate >= 95 THEN 1 ELSE 0 END)
         AS meet_all_participation
FROM part GROUP BY system, school
