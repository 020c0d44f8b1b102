-- uses: merged_versions
SELECT * EXCLUDE (corrected) FROM merged_versions WHERE NOT corrected
