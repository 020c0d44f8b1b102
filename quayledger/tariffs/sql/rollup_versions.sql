-- uses: merged_versions
SELECT corrected, hts6, avg(COLUMNS('^(.*_rate)$')) AS '\1', min(COLUMNS('^(begin_.*)$')) AS '\1',
       if(max(end_effective_date) > '2025-12-31', DATE '2025-12-31', max(end_effective_date)) AS end_effective_date,
       if(max(end_effective_date_99) > '2025-12-31', DATE '2025-12-31', max(end_effective_date_99))
           AS end_effective_date_99
FROM merged_versions GROUP BY corrected, hts6
