-- The wear of each compound after every number of laps that a race can have.
-- uses: usable_races
WITH ages AS (
    SELECT *, unnest(range(1, (SELECT max(total_laps) FROM usable_races) + 1)) AS age
    FROM (VALUES ('SOFT', 1.4), ('MEDIUM', 1.0), ('HARD', 0.7), ('INTERMEDIATE', 1.1), ('WET', 1.2)) AS c(compound,
           factor)
)
SELECT compound, age, [least(100, age::DOUBLE * 0.8 * factor * wheel) FOR wheel IN [1.05, 1.02, 0.98, 0.95]] AS wear,
       (wear[1] + wear[2] + wear[3] + wear[4]) / 4 AS mean_wear,
       sum(mean_wear) OVER (PARTITION BY compound ORDER BY age) AS summed_wear
FROM ages
