-- Pearson's r of related measures.
-- uses: raw_measures
SELECT var1, var2, count(y.amount) AS pair_count,
       if(isfinite(corr(x.amount, y.amount)), corr(x.amount, y.amount), 0) AS pearson_r
FROM (VALUES ('throttle', 'engine_load'), ('throttle', 'torque'), ('speed', 'downforce'), ('speed', 'drag_coefficient'),
             ('fuel_level', 'tire_wear_fl'), ('rain_intensity', 'speed'), ('engine_load', 'engine_temperature')
     ) AS related(var1, var2)
LEFT JOIN raw_measures AS x ON x.measure = var1
LEFT JOIN raw_measures AS y ON y.arrival_seq = x.arrival_seq AND y.measure = var2
GROUP BY ALL
