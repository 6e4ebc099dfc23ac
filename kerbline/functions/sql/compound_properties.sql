-- Relative wear and grip, warm-up laps and best temperature of each compound.
SELECT compound, wear::DOUBLE AS wear_factor, grip::DOUBLE AS grip_factor, warmup_laps, optimum::DOUBLE AS optimum_temp
FROM (VALUES ('SOFT', 1.4, 1.05, 1, 100), ('MEDIUM', 1.0, 1.0, 2, 95), ('HARD', 0.7, 0.95, 3, 90),
             ('INTERMEDIATE', 1.1, 0.88, 2, 80), ('WET', 1.2, 0.75, 2, 75))
     AS known(compound, wear, grip, warmup_laps, optimum)
