-- Content area of each grade 3-12 test row.
SELECT year, system, school, grade, subgroup, subject,
       CASE WHEN subject = 'RLA' THEN 'ELA'
            WHEN subject IN ('Algebra I','Algebra II','Geometry','Integrated Math I','Integrated Math II','Integrated Math III')
              THEN CASE WHEN grade IN ('3','4','5','6','7','8') THEN 'Math' ELSE 'HS Math' END
            WHEN subject IN ('English I','English II','English III')
              THEN CASE WHEN grade IN ('3','4','5','6','7','8') THEN 'ELA' ELSE 'HS English' END
            WHEN subject IN ('Biology I','Chemistry')
              THEN CASE WHEN grade IN ('3','4','5','6','7','8') THEN 'Science' ELSE 'HS Science' END
            ELSE subject END AS subject_area
FROM school_base WHERE grade IN ('3','4','5','6','7','8','9','10','11','12')
