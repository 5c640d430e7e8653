-- Typed English-proficiency records with a student id.
SELECT test_year, TRY_CAST(substr(district_code, 3) AS BIGINT) AS system, school_code AS school, student_id,
       grade, time_in_program,
       coalesce(race_black = 'Y', false) AS black, coalesce(ethnicity_hispanic = 'H', false) AS hispanic,
       coalesce(race_native = 'Y', false) AS native, coalesce(race_pacific = 'Y', false) AS pacific,
       coalesce(race_asian = 'Y', false) AS asian, coalesce(race_white = 'Y', false) AS white,
       coalesce(iep_status = 'Y', false) AS swd,
       TRY_CAST(trim(literacy_level) AS DOUBLE) AS literacy, TRY_CAST(trim(composite_level) AS DOUBLE) AS composite
FROM elpa_results WHERE student_id IS NOT NULL
