-- The settings of the usable races.
-- uses: race_config_check
SELECT race_configs.*, upper(weather_mode) = 'DRY' AS dry, allowed_compounds
FROM race_configs JOIN race_config_check USING (race_id)
WHERE usable
