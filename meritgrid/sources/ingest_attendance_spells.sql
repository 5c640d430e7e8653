-- Enrollment-spell rows that pass every validity check, columns unchanged.
SELECT * FROM attendance_spells
WHERE grade IN ('K', '01', '02', '03', '04', '05', '06', '07', '08', '09', '10', '11', '12')
  AND student_key IS NOT NULL AND begin_date <= end_date AND isp_days >= 0
  AND (cnt_total IS NULL OR cnt_total >= 0)
