-- 2016 schools with the district they belong to in 2017 (successor districts of a dissolved one).
WITH prior AS (SELECT DISTINCT year, system, school FROM school_base WHERE year = 2016)
SELECT year, system AS prior_system,
       CAST(CASE WHEN system = 792 AND school IN (1, 6, 5, 195) THEN 793
                 WHEN system = 792 AND school IN (3, 20, 30, 90, 150, 155, 7, 33, 95, 170, 25) THEN 794
                 WHEN system = 792 AND school IN (8, 55, 60, 63, 65, 168, 183, 190) THEN 795
                 WHEN system = 792 AND school IN (111, 109, 100, 70, 160) THEN 796
                 WHEN system = 792 AND school = 116 THEN 797
                 WHEN system = 792 AND school IN (130, 133, 123, 78) THEN 798
                 ELSE system END AS BIGINT) AS system,
       school,
       system = 792 AND school IN (1, 6, 5, 195, 3, 20, 30, 90, 150, 155, 7, 33, 95, 170, 25, 8, 55, 60, 63, 65,
                                   168, 183, 190, 111, 109, 100, 70, 160, 116, 130, 133, 123, 78) AS rekeyed
FROM prior
