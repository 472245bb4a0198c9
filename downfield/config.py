"""Default parameters of the pipeline.

Every operator takes these as arguments; the values here are the defaults a
season-to-model run uses.
"""

from __future__ import annotations

# Play types the classifier predicts, as written in the feed (case-sensitive).
MODELLED_PLAY_TYPES = ("pass", "run", "punt", "field_goal")

# Seasons that go into the combined training table (inclusive).
COMBINED_FIRST_SEASON = 2020
COMBINED_LAST_SEASON = 2024

# Year range scanned by the incremental season loader (inclusive).
INGEST_FIRST_SEASON = 2016
INGEST_LAST_SEASON = 2024

# Hold-out split and cross-validation.
SEED = 42
TEST_FRACTION = 0.2
TUNING_FOLDS = 2
LEAGUE_FOLDS = 5

# Key of one play in the feed.
PLAY_KEY = ("game_id", "play_id")

# Numeric model inputs, in design-matrix order.
FOREST_NUMERIC_FEATURES = (
    "down",
    "ydstogo",
    "yardline_100",
    "qtr",
    "game_seconds_remaining",
    "score_differential",
    "is_losing",
    "short_yardage",
    "late_game",
    "medium_yardage",
    "long_yardage",
    "quarter_half",
    "clock_pressure",
    "red_zone",
    "season",
    "shotgun",
    "no_huddle",
    "goal_to_go",
    "defteam_timeouts_remaining",
    "posteam_timeouts_remaining",
    "half_seconds_remaining",
    "quarter_seconds_remaining",
)

# Categorical model inputs, one-hot encoded after the numeric ones.
CATEGORICAL_FEATURES = ("posteam_type", "defteam")

# Numeric inputs of the pass-or-run logistic baseline.
LOGISTIC_NUMERIC_FEATURES = (
    "down",
    "ydstogo",
    "yardline_100",
    "qtr",
    "game_seconds_remaining",
    "score_differential",
    "is_losing",
    "short_yardage",
    "late_game",
    "medium_yardage",
    "long_yardage",
    "quarter_half",
    "clock_pressure",
    "red_zone",
    "season",
    "goal_to_go",
)

# Categorical inputs of the logistic baseline.
LOGISTIC_CATEGORICAL_FEATURES = ("posteam_type", "defteam", "posteam")
