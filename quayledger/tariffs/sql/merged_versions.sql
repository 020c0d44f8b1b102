-- uses: surcharge_versions, crosswalk_entries
SELECT line.corrected, line.padded AS hts8, left(line.code, 6) AS hts6, entry.mapped_99_code,
       line.mfn_ad_val_rate, line.mfn_specific_rate, line.mfn_other_rate,
       line.begins AS begin_effect_date, line.ends AS end_effective_date,
       extra.surcharge_rate, extra.begins AS begin_effect_date_99, extra.ends AS end_effective_date_99,
       line.mfn_ad_val_rate + coalesce(extra.surcharge_rate, 0) AS effective_ad_val_rate
FROM schedule_versions line
JOIN crosswalk_entries entry ON entry.hts8 = line.padded
LEFT JOIN surcharge_versions extra ON extra.code = entry.mapped_99_code AND extra.corrected = line.corrected
WHERE line.mfn_other_rate IS DISTINCT FROM 9999.999999::DOUBLE
