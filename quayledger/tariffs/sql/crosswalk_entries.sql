SELECT replace(hts8, '.', '') AS hts8, replace(mapped_99_code, '.', '') AS mapped_99_code FROM tariff_crosswalk
