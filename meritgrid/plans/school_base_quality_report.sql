-- Problems in the test count file per school and year.
SELECT year, system, school, count(*) AS n_rows,
       count(*) - count(DISTINCT (subject, grade, subgroup)) AS n_repeated,
       count(*) FILTER (WHERE (enrolled IS NULL OR tested IS NULL OR valid_tests IS NULL OR n_below IS NULL
                               OR n_approaching IS NULL OR n_on_track IS NULL OR n_mastered IS NULL)
                              AND subject NOT IN ('ACT Composite', 'Graduation Rate')) AS n_null_counts,
       count(*) FILTER (WHERE subgroup NOT IN ('All Students', 'Black/Hispanic/Native American',
                               'Economically Disadvantaged', 'Students with Disabilities',
                               'English Language Learners with T1/T2', 'English Learners with T1/T2',
                               'Super Subgroup', 'Black or African American', 'Hispanic',
                               'American Indian or Alaska Native', 'Native Hawaiian or Other Pacific Islander',
                               'Asian', 'White')) AS n_unknown_subgroup,
       count(*) FILTER (WHERE coalesce(tested > enrolled, false) OR coalesce(valid_tests > tested, false)
                              OR coalesce(n_below + n_approaching + n_on_track + n_mastered <> valid_tests, false))
         AS n_impossible
FROM school_base GROUP BY year, system, school
