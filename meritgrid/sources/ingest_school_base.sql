-- Collapsed test-count rows (each count at its largest non-NULL value) that pass the count checks.
WITH base AS (
  SELECT year, system, school, subject, grade, subgroup,
         max(enrolled) AS enrolled, max(tested) AS tested, max(valid_tests) AS valid_tests,
         max(n_below) AS n_below, max(n_approaching) AS n_approaching,
         max(n_on_track) AS n_on_track, max(n_mastered) AS n_mastered,
         max(grad_cohort) AS grad_cohort, max(grad_count) AS grad_count,
         max(n_ready_grad) AS n_ready_grad, max(n_21_and_above) AS n_21_and_above
  FROM school_base GROUP BY year, system, school, subject, grade, subgroup)
SELECT * FROM base
WHERE coalesce(least(enrolled, tested, valid_tests, n_below, n_approaching, n_on_track, n_mastered,
                     grad_cohort, grad_count, n_ready_grad, n_21_and_above), 0) >= 0
  AND NOT coalesce(tested > enrolled, false) AND NOT coalesce(valid_tests > tested, false)
  AND NOT coalesce(n_below + n_approaching + n_on_track + n_mastered <> valid_tests, false)
