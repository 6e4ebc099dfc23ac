-- The race rules that each well-formed plan breaks.
-- uses: tidy_plans
SELECT plan_id, race_id, flatten([
    if(len(stops) > max_stops, ['too_many_stops'], []),
    if(list_has_all(allowed_compounds, [s.compound FOR s IN driven]), [], ['compound_not_allowed']),
    if(list_min([s.end_lap - s.start_lap + 1 FOR s IN driven]) < min_stint_laps, ['stint_too_short'], []),
    if([s.stint_number FOR s IN driven] = [s.pos FOR s IN driven]
       AND [s.start_lap - 1 FOR s IN driven] || [total_laps] = [0] || [s.end_lap FOR s IN driven], [],
              ['stint_sequence']),
    if(len(stops) + 1 = len(driven), [], ['pit_count']),
    if(list_max([p.stint_before FOR p IN stops]) > len(driven), ['pit_stint_unknown'], []),
    if(len([p FOR p IN stops IF driven[p.stint_before].end_lap != p.pit_lap]) > 0, ['pit_lap_mismatch'], []),
    if(dry AND len(stops) > 0 AND list_unique([s.compound FOR s IN driven]) = 1, ['single_dry_compound'], [])
]) AS errors, len(errors) = 0 AS valid
FROM tidy_plans
