-- uses: timeline_versions
SELECT hts6, month, base_mfn_rate,
       coalesce(last_value(active IGNORE NULLS) OVER (ORDER BY hts6, month), 0) AS surcharge_rate,
       rate AS effective_ad_val_rate
FROM timeline_versions WHERE NOT corrected
