-- uses: surcharge_versions, crosswalk_entries
SELECT *, CASE WHEN schedule_rows = 0 THEN 'unknown_line' WHEN usable_rows = 0 THEN 'dropped_line'
               WHEN surcharge_rows = 0 THEN 'unknown_surcharge'
               WHEN entries > 1 OR usable_rows > 1 OR surcharge_rows > 1 THEN 'multiplied' ELSE 'ok' END AS status
FROM (
    SELECT *, (SELECT count(*) FROM schedule_versions WHERE NOT corrected AND padded = hts8) AS schedule_rows,
           (SELECT count(*) FROM schedule_versions
            WHERE NOT corrected AND padded = hts8 AND mfn_other_rate IS DISTINCT FROM 9999.999999::DOUBLE) AS usable_rows,
           (SELECT count(*) FROM surcharge_versions WHERE NOT corrected AND code = mapped_99_code) AS surcharge_rows
    FROM (SELECT hts8, mapped_99_code, count(*) AS entries FROM crosswalk_entries GROUP BY ALL)
)
