"""Column names and keys shared across the library."""

# All series share one calendar, so (season, round) identifies the same weekend in every series.
WEEKEND_KEYS = ("season", "round")
EVENT_KEYS = ("series_id", *WEEKEND_KEYS)
SESSION_KEYS = (*EVENT_KEYS, "session_type")
ENTRANT_KEYS = (*EVENT_KEYS, "driver")
RESULT_KEYS = (*SESSION_KEYS, "result_seq")

QUALIFYING = "Q"
PRACTICE_SESSIONS = ("FP1", "FP2", "FP3")
SESSION_TYPES = (QUALIFYING, *PRACTICE_SESSIONS)

GAP_COLUMNS = ("fp1_gap", "fp2_gap", "fp3_gap")
FEATURE_COLUMNS = (
    "best_qual_time",
    "driver_avg_qual_pos",
    "constructor_strength",
    *GAP_COLUMNS,
)
LABEL_COLUMN = "qual_position"

PREDICTED_COLUMN = "predicted_position"
ACTUAL_COLUMN = "actual_position"


def session_column_name(session_type: str, measure: str) -> str:
    """Return the column name for a session type and measure, such as ``fp1_gap``."""
    return f"{session_type.lower()}_{measure}"
