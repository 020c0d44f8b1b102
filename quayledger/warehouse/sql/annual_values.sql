-- The annual indicators with a numeric year and without NaN.
SELECT * REPLACE (nullif(obs_value, 'NaN'::DOUBLE) AS obs_value), time_period::INT AS year FROM annual_indicators
