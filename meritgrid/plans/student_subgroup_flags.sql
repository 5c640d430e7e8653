-- Per-student economically disadvantaged, English learner and disability flags.
SELECT student_key,
       bool_or(coalesce(direct_cert_econ_dis = 'Y', false)) AS ed,
       bool_or(coalesce(english_learner = 'Y', false) OR coalesce(transitional_1 = 'Y', false)
               OR coalesce(transitional_2 = 'Y', false)) AS el,
       bool_or(coalesce('Y' IN (p01, p02, p04, p05, p06, p07, p08, p09, p10, p11, p12, p13, p14,
                                p15, p17, p18), false)) AS swd
FROM student_demographics
GROUP BY student_key
