-- Published school-wide value-added level in 2017 and 2016, with the level's letter.
WITH lv AS (
  SELECT year, system, school, max(level) AS level FROM growth_estimates
  WHERE test = 'School-Wide' AND subject = 'Composite' GROUP BY year, system, school)
SELECT c.system, c.school, c.level, p.level AS level_prior,
       CASE c.level WHEN 'Level 5' THEN 'A' WHEN 'Level 4' THEN 'B' WHEN 'Level 3' THEN 'C'
                    WHEN 'Level 2' THEN 'D' WHEN 'Level 1' THEN 'F' END AS grade_growth
FROM lv c LEFT JOIN lv p ON p.year = 2016 AND p.system = c.system AND p.school = c.school
WHERE c.year = 2017
