-- Whole years in the program from the irregular time codes of 2017 records.
SELECT test_year, student_id, school_code, grade, time_in_program,
       CASE WHEN time_in_program IN ('<1', '0.1', '0.3', '0.5', '0.7', '3m', '8M') THEN 0.0
            WHEN time_in_program IN ('1y', '1+') THEN 1.0
            WHEN time_in_program IN ('2y', '2Y', '2+') THEN 2.0
            WHEN time_in_program IN ('3y', '3+') THEN 3.0
            WHEN time_in_program IN ('4y', '4+') THEN 4.0
            WHEN time_in_program IN ('5y', '5+') THEN 5.0
            WHEN time_in_program = '6y' THEN 6.0
            WHEN time_in_program = '7y' THEN 7.0
            WHEN time_in_program = '8y' THEN 8.0
            WHEN time_in_program = '  ' THEN grade END AS years
FROM elpa_results WHERE test_year = 2017
