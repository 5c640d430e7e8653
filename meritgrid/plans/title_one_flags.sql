-- 1 when the roster school's system-school code is on the Title I list.
WITH listed AS (
  SELECT DISTINCT CAST(split_part(trim(school_code), '-', 1) AS BIGINT) AS system,
                  CAST(split_part(trim(school_code), '-', 2) AS BIGINT) AS school
  FROM title_one_schools WHERE regexp_full_match(trim(school_code), '[0-9]+-[0-9]+'))
SELECT r.system, r.school, CASE WHEN l.school IS NULL THEN 0 ELSE 1 END AS title_1
FROM roster r LEFT JOIN listed l ON l.system = r.system AND l.school = r.school
