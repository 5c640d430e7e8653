-- Records extracted on or after July 1 of their school year, per year and district.
SELECT school_year, district_no, count(*) AS n_records,
       count(*) FILTER (WHERE extract_ts >= make_timestamp(school_year, 7, 1, 0, 0, 0)) AS n_late,
       ((2000 * count(*) FILTER (WHERE extract_ts >= make_timestamp(school_year, 7, 1, 0, 0, 0))
         + count(*)) // (2 * count(*))) / 10.0 AS pct_late,
       max(extract_ts) AS last_extract
FROM attendance_spells
GROUP BY school_year, district_no
