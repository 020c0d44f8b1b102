-- uses: rollup_versions
SELECT corrected, hts6, month, mfn_ad_val_rate AS base_mfn_rate,
       if(month BETWEEN begin_effect_date_99 AND end_effective_date_99, coalesce(surcharge_rate, 0), NULL) AS active,
       CASE WHEN month >= '2025-06-01' THEN 0.10 WHEN month >= '2025-04-01' THEN 1.25
            WHEN month >= '2025-03-01' THEN 0.20 WHEN month >= '2025-02-01' THEN 0.10 ELSE 0 END::DOUBLE AS blanket_rate,
       mfn_ad_val_rate + coalesce(active, 0) + blanket_rate AS rate
FROM (
    SELECT *, unnest(generate_series(date_trunc('month', begin_effect_date)::TIMESTAMP,
                                     end_effective_date::TIMESTAMP, INTERVAL 1 MONTH)) AS month
    FROM rollup_versions
)
WHERE month >= begin_effect_date
