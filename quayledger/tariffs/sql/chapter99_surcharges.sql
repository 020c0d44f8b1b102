-- uses: surcharge_versions
SELECT code AS hts8, surcharge_rate, begins AS begin_effect_date, ends AS end_effective_date
FROM surcharge_versions WHERE NOT corrected
