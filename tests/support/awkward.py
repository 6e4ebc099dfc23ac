"""Input tables in which nearly every row covers a different edge case. The malformed strings are synthetic."""

from __future__ import annotations

import json

from tests.support.samples import (
    ABSENT,
    INF,
    NAN,
    bronze_rows,
    event,
    make_consistent_run,
    line_rows,
    message_rows,
    plan,
    race,
)

SPECIAL_CHARS_SESSION_ID = "Prüfung 7/b:2 %20"
LAPS = 12

TYPED_FAULTS = [
    {"event_id": " \t"},
    {"event_id": "e0003", "telemetry__speed": 10.0},
    {"event_id": "claimed late", "throttle": 101.0},
    {"event_id": "claimed late"},
    {"event_id": "E0003"},
    {"session_id": None},
    {"session_id": SPECIAL_CHARS_SESSION_ID},
    {"session_id": "007"},
    {"session_id": "__HIVE_DEFAULT_PARTITION__"},
    {"session_id": "long" * 100},
    {"car_id": ""},
    {"car_id": " ", "lap_number": None},
    {"timestamp": "2025-02-30T10:00:00Z"},
    {"timestamp": "2025-03-01 12:00:00"},
    {"timestamp": "2025-03-01T12:00:00Z\n"},
    {"timestamp": "2025-03-01T24:00:00Z"},
    {"timestamp": "2025-03-01T06:30:05.000001-05:30", "lap_number": 1},
    {"timestamp": "2025-03-01T12:00:05", "lap_number": -1},
    {"timestamp": ""},
    {"brake": -0.5},
    {"fuel_level": 150.5},
    {"telemetry__speed": 450.0, "telemetry__rpm": 22000.0},
    {"telemetry__speed": 450.5},
    {"telemetry__rpm": -1.0},
    {"telemetry__speed": None, "speed": 300.0},
    {
        "telemetry": None,
        "aerodynamics": None,
        "tires": None,
        "speed": 999.0,
        "rpm": -1.0,
        "downforce": 5.0,
    },
    {"tires__tire_temp": []},
    {"tires__tire_temp": [90.0, 90.0, None, 90.0]},
    {"tires__tire_wear": [1.0, 2.0, 3.0, 4.0, 105.0]},
    {"tires__compound": "soft", "session_type": "race "},
]
NON_FINITE_FAULTS = [
    {
        "throttle": NAN,
        "fuel_level": NAN,
        "telemetry__speed": NAN,
        "session_type": "TEST",
    },
    {"telemetry__torque": INF, "aerodynamics__drag_coefficient": -INF},
    {"brake": INF},
    {"tires__tire_wear": [NAN, 1.0, 1.0, 1.0]},
]
JSON_FAULTS = [
    {"event_id": ABSENT},
    {"event_id": 17},
    {"session_id": ""},
    {"schema_version": 1.0},
    {"lap_number": 2.0},
    {"lap_number": -2.5},
    {"lap_number": ABSENT, "is_in_pit": 1, "tire_compound": "WET"},
    {
        "is_in_pit": True,
        "tire_compound": "HARD",
        "powertrain": {"fuel_remaining_pct": "40"},
    },
    {"is_in_pit": True, "tire_compound": ""},
    {"throttle": "50"},
    {"throttle": True},
    {"telemetry": "offline", "speed": 100.0},
    {"telemetry": {}},
    {"tires__tire_wear": [1, "2", [3], {"a": 4}]},
    {"tires__tire_wear": "n/a", "vehicle_status": None},
    {"ping": None},
    {"diagnostics": {"ping": 1, "log": "x" * 5000}, "scenario": 4},
]
ANOMALY_LISTS = [
    [
        {"type": "HOT", "severity": "LOW"},
        17,
        None,
        {"type": "HOT", "severity": "HIGH", "description": "again"},
    ],
    [{"type": 5}, json.dumps({"type": "WRAPPED"}), "not json", [{"type": "NESTED"}]],
    json.dumps([{"type": "ENCODED_TWICE"}]),
    {"type": "NO_LIST"},
]
NON_EVENT_LINES = [
    "",
    " \t\r",
    "null",
    "42",
    "[{}]",
    "{}",
    '{"a":1}{"b":2}',
    '{"a":1},{"b":2}',
    '{"a":1}]',
    "{'a':1}",
    '{"a":',
]


def _make_events(faults: list[dict]) -> list[dict]:
    valid_events = [event(index) for index in range(40)]
    return valid_events + [
        event(index, **overrides) for index, overrides in enumerate(faults, 40)
    ]


def _event_tables() -> dict[str, list[dict]]:
    text_anomalies = [
        {"anomaly_flag": True, "active_anomalies": json.dumps(anomalies)}
        for anomalies in ANOMALY_LISTS
    ]
    text_anomalies += [
        {"active_anomalies": '[{"type":"UNFLAGGED"}]'},
        {"active_anomalies": '[{"type":"CUT"}, {"ty'},
    ]
    json_anomalies = [
        {"anomaly_flag": True, "active_anomalies": anomalies}
        for anomalies in ANOMALY_LISTS
    ]
    json_events = _make_events(TYPED_FAULTS + JSON_FAULTS + json_anomalies)
    lines = line_rows([*json_events, *NON_EVENT_LINES, json.dumps(event(200)) + "\r"])
    return {
        "bronze_events": bronze_rows(
            _make_events(TYPED_FAULTS + NON_FINITE_FAULTS + text_anomalies)
        ),
        "landing_lines": lines
        + line_rows([event(201)], "left.jsonl.tmp", first_id=1000),
        "topic_messages": message_rows(
            [
                *json_events,
                *map(str.encode, NON_EVENT_LINES),
                None,
                b'{"event_id":"\xff"}',
            ]
        ),
    }


def _store_tables() -> dict[str, list[dict]]:
    raw_values = [
        "n/a",
        "212,4",
        " 188.5 ",
        "2.015e2",
        "NaN",
        "1e999",
        "12d",
        ".5",
        "",
        None,
    ]
    wear_arrays = [None, [1.0, 2.0], [60.0, NAN, None, 4.0, 5.0], [20.0, 0.0, 1.0, 0.0]]
    events = [
        {
            "doc_id": doc_id,
            "event_id": f"e{doc_id:04d}" if doc_id % 3 else None,
            "car_id": f"K{doc_id % 4}",
        }
        | {
            "event_time": event(20 - doc_id)["timestamp"] if doc_id % 5 else "soon",
            "ping": False if doc_id == 7 else None,
        }
        | {
            "speed": raw_value,
            "g_force": raw_values[doc_id - 1],
            "torque": "950",
            "tire_wear": wear_arrays[doc_id % 4],
        }
        for doc_id, raw_value in enumerate(raw_values)
    ]
    first_flagged_id = f"e{40 + len(TYPED_FAULTS) + len(JSON_FAULTS):04d}"
    anomalies = [
        {"session_id": "S1", "event_id": first_flagged_id, "anomaly_type": name}
        for name in ("HOT", "hot")
    ]
    sessions = [
        {"session_id": session_id, "team": "Stale", "laps_completed": 99}
        for session_id in ("S1", "s1")
    ]
    return {
        "store_events": events,
        "store_sessions": sessions,
        "store_anomalies": anomalies,
    }


# Each entry corrupts one part of a consistent run: a stint, pit stop or lap record by index, the plan, or the totals.
RUN_FAULTS = [
    ("stints", 0, {"start_lap": 2}),
    ("stints", 0, {"end_lap": 2}),
    ("stints", 0, {"compound": "soft"}),
    ("stints", 0, {"compound": " SOFT"}),
    ("stints", 0, {"ending_fuel": NAN}),
    ("stints", 0, {"ending_tire_wear": 0.0}),
    ("stints", 1, {"compound": "WET"}),
    ("stints", 1, {"compound": "SOFT"}),
    ("stints", 1, {"stint_id": "s1", "stint_number": 1}),
    ("stints", 1, {"start_lap": 4, "starting_tire_wear": 30.0}),
    ("stints", 2, {"stint_number": None}),
    ("stints", 2, {"end_lap": 50}),
    ("stints", 2, {"end_lap": 8}),
    ("pit_stops", 0, {"pit_lap": 0}),
    ("pit_stops", 0, {"duration_sec": 0.5}),
    ("pit_stops", 0, {"duration_sec": INF}),
    ("pit_stops", 0, {"compound_after": None}),
    ("pit_stops", 0, {"compound_before": "SLICK"}),
    (
        "pit_stops",
        1,
        {"pit_lap": 4, "stint_before": 1, "stint_after": 2, "duration_sec": 30.0},
    ),
    ("pit_stops", 1, {"pit_lap": LAPS, "stint_before": 3, "stint_after": 4}),
    ("pit_stops", 1, {"stint_before": 7, "stint_after": 8}),
    ("pit_stops", 1, {"stint_after": 2}),
    ("records", 0, {"race_lap": 3}),
    ("records", 4, {"race_lap": 3, "lap_time_sec": None}),
    (
        "records",
        4,
        {
            "lap_time_sec": -5.0,
            "fuel_remaining_kg": -1.0,
            "tire_wear_fl": -1.0,
            "tire_wear_fr": -2.0,
        },
    ),
    (
        "records",
        4,
        {
            "lap_time_sec": NAN,
            "fuel_remaining_kg": -INF,
            "degradation": [-0.1, NAN, None, -0.1, INF],
        },
    ),
    ("records", 4, {"tire_wear_rl": 85.5}),
    ("records", 4, {"tire_wear_rl": 85.0, "tire_wear_rr": 81.0}),
    ("plan", 0, {"stints": None, "pit_stops": None}),
    ("plan", 0, {"stints": [None], "pit_stops": [None]}),
    ("plan", 0, {"pit_stops": None}),
    ("plan", 0, {"race_id": "unknown"}),
    ("plan", 0, {"race_id": "one stop"}),
    (
        "totals",
        0,
        {
            "total_laps": 11,
            "final_fuel_kg": -1.0,
            "final_wear_fl": NAN,
            "final_wear_rr": 90.0,
        },
    ),
    ("totals", 0, {"is_feasible": False}),
    ("totals", 0, {"is_feasible": False, "pit_stop_count": 1}),
    ("totals", 0, {"warnings": ["rain", None, "rain", "Rain"]}),
    ("totals", 0, {"plan_id": -1}),
]


def _plan_tables() -> dict[str, list[dict]]:
    races = [
        race(total_laps=LAPS),
        race("one stop", total_laps=LAPS, max_stops=1),
        race(
            "Überland",
            total_laps=23,
            min_stint_laps=4,
            pit_step_laps=4,
            weather_mode="wet",
            max_stops=9,
        ),
        race("one stint", total_laps=5, min_stint_laps=5, weather_mode="Mixed"),
        race(
            "to the canvas",
            total_laps=260,
            starting_fuel=600.0,
            max_tire_wear=100.0,
            min_stint_laps=100,
        ),
        race("thirsty", total_laps=9, starting_fuel=17.0),
        race(
            "huge", total_laps=30, min_stint_laps=1, max_stops=4, weather_mode="MIXED"
        ),
        race(""),
        *(
            race(f"bad {name}", **{name: 0})
            for name in ("total_laps", "min_stint_laps", "pit_step_laps")
        ),
        *(
            race(f"bad {name}", **{name: NAN})
            for name in ("starting_fuel", "pit_stop_loss_sec", "max_tire_wear")
        ),
        race("bad stops", max_stops=-1),
        race("bad weather", weather_mode="DRY "),
    ]
    tables = {"race_configs": races, "race_plans": [], "plan_runs": [], "run_laps": []}
    for plan_id, (target, index, overrides) in enumerate(
        RUN_FAULTS + [("plan", 0, {})] * 8
    ):
        race_plan = plan(plan_id, ("SOFT", 1, 4), ("HARD", 5, 8), ("SOFT", 9, LAPS))
        totals, records = make_consistent_run(
            race_plan, LAPS, lap_seconds=90.0 + plan_id % 3 / 8
        )
        {**race_plan, "plan": [race_plan], "totals": [totals], "records": records}[
            target
        ][index].update(overrides)
        tables["race_plans"].append(race_plan)
        tables["plan_runs"].append(totals)
        tables["run_laps"] += (
            [] if plan_id == len(RUN_FAULTS) else [*records, records[4]]
        )
    return tables


def edge_case_tables() -> dict[str, list[dict]]:
    return _event_tables() | _store_tables() | _plan_tables()
