-- Student-weighted pooled end-of-course estimate per school (US History excluded).
WITH rows AS (
  SELECT * FROM growth_estimates WHERE test = 'EOC' AND year = 2017 AND subject <> 'US History'),
agg AS (
  SELECT system, school, sum(number_of_students) AS n_students,
         sum(number_of_students * growth_measure) AS sw,
         sum(power(number_of_students * standard_error, 2)) AS sse,
         count(*) FILTER (WHERE number_of_students IS NULL OR growth_measure IS NULL OR standard_error IS NULL) AS gaps
  FROM rows GROUP BY system, school),
est AS (
  SELECT system, school, n_students,
         CASE WHEN gaps = 0 AND n_students > 0 THEN sw / n_students END AS estimate,
         CASE WHEN gaps = 0 AND n_students > 0 THEN sqrt(sse) / n_students END AS standard_error
  FROM agg),
idx AS (SELECT *, CASE WHEN standard_error <> 0 THEN estimate / standard_error END AS growth_index FROM est)
SELECT *, CASE WHEN growth_index < -2 THEN 'Level 1' WHEN growth_index < -1 THEN 'Level 2'
               WHEN growth_index < 1 THEN 'Level 3' WHEN growth_index < 2 THEN 'Level 4'
               WHEN growth_index IS NOT NULL THEN 'Level 5' END AS level
FROM idx
