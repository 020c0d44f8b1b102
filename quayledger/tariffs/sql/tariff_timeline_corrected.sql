-- uses: timeline_versions
SELECT hts6, month, base_mfn_rate, coalesce(active, 0) AS surcharge_rate, blanket_rate, rate AS effective_ad_val_rate
FROM timeline_versions WHERE corrected
