-- The schedule twice: as the published timeline reads it, and corrected.
SELECT corrected, if(corrected, padded, hts8) AS code, padded, mfn_text_rate,
       mfn_ad_val_rate, mfn_specific_rate, mfn_other_rate, quantity_1_code,
       if(corrected OR begin_effect_date BETWEEN '1677-09-22' AND '2262-04-11', begin_effect_date, NULL) AS begins,
       if(corrected OR end_effective_date BETWEEN '1677-09-22' AND '2262-04-11', end_effective_date, NULL) AS ends
FROM (
    SELECT unnest([false, true]) AS corrected, hts8, if(length(hts8) < 8, lpad(hts8, 8, '0'), hts8) AS padded,
           mfn_text_rate, quantity_1_code,
           nullif(COLUMNS('^(mfn_(?:ad_val|specific|other)_rate)$'), 'NaN'::DOUBLE) AS '\1',
           try_strptime(regexp_extract(COLUMNS('^(.*_date)$'), '^\d{1,2}/\d{1,2}/\d{4}$'), '%m/%d/%Y')::DATE AS '\1'
    FROM tariff_schedule
)
