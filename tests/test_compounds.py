from kerbline.plans.saved import get_stint_compounds
from tests.support.compare import collect_sorted_rows


def test_stints_are_enriched_with_compound_properties(spark):
    stints = [("SOFT", 1, 10), ("HARD", 11, 12), ("SLICK", 13, 20)]
    plans_df = spark.createDataFrame(
        [(7, stints), (8, [])],
        "plan_id long, stints array<struct<compound: string, start_lap: int, end_lap: int>>",
    )
    assert collect_sorted_rows(get_stint_compounds(plans_df)) == [
        (7, 1, "SOFT", 10, 1.4, 1.05, 1, 100.0, 9),
        (7, 2, "HARD", 2, 0.7, 0.95, 3, 90.0, 0),
        (7, 3, "SLICK", 8, None, None, None, None, None),
    ]
