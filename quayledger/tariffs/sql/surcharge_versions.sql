-- uses: schedule_versions
SELECT corrected, code, begins, ends, coalesce(CASE
           WHEN mfn_ad_val_rate < 9999 THEN mfn_ad_val_rate
           WHEN mfn_ad_val_rate >= 9999
           THEN try_cast(regexp_extract(mfn_text_rate, '(\d+(\.\d+)?)[[:space:]]*%', 1) AS DOUBLE) / 100
       END, 0) AS surcharge_rate
FROM schedule_versions WHERE code LIKE '99%'
