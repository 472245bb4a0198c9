"""Each query with a reference SQL statement gives the same rows as DuckDB running it."""

import math
import os

import duckdb
import pytest

from downfield.plans import browse, features, feed, history, prepare, seasons, situations, star

CASES = {
    "upsert_play_feed": (feed.upsert_play_feed, feed.UPSERT_PLAY_FEED_SQL),
    "daily_feed_loads": (feed.daily_feed_loads, feed.DAILY_FEED_LOADS_SQL),
    "play_versions": (history.play_versions, history.PLAY_VERSIONS_SQL),
    "answers_then_and_now": (history.answers_then_and_now, history.ANSWERS_THEN_AND_NOW_SQL),
    "drive_summaries": (history.drive_summaries, history.DRIVE_SUMMARIES_SQL),
    "play_calling_history": (history.play_calling_history, history.PLAY_CALLING_HISTORY_SQL),
    "situation_tendencies": (situations.situation_tendencies, situations.SITUATION_TENDENCIES_SQL),
    "field_goal_range": (situations.field_goal_range, situations.FIELD_GOAL_RANGE_SQL),
    "feature_drift": (situations.feature_drift, situations.FEATURE_DRIFT_SQL),
    "restated_plays": (feed.restated_plays, feed.RESTATED_PLAYS_SQL),
    "late_play_records": (feed.late_play_records, feed.LATE_PLAY_RECORDS_SQL),
    "request_latency": (feed.request_latency, feed.REQUEST_LATENCY_SQL),
    "play_type_frequencies": (feed.play_type_frequencies, feed.PLAY_TYPE_FREQUENCIES_SQL),
    "team_play_counts": (feed.team_play_counts, feed.TEAM_PLAY_COUNTS_SQL),
    "mean_epa_by_team": (feed.mean_epa_by_team, feed.MEAN_EPA_BY_TEAM_SQL),
    "team_name_lookup": (feed.team_name_lookup, feed.TEAM_NAME_LOOKUP_SQL),
    "unknown_team_codes": (feed.unknown_team_codes, feed.UNKNOWN_TEAM_CODES_SQL),
    "team_play_type_shares": (features.team_play_type_shares, features.TEAM_PLAY_TYPE_SHARES_SQL),
    "team_type_crosstab": (features.team_type_crosstab, features.TEAM_TYPE_CROSSTAB_SQL),
    "run_pass_rates": (features.run_pass_rates, features.RUN_PASS_RATES_SQL),
    "label_domain": (features.label_domain, features.LABEL_DOMAIN_SQL),
    "training_groups": (features.training_groups, features.TRAINING_GROUPS_SQL),
    "team_tendency_rates": (features.team_tendency_rates, features.TEAM_TENDENCY_RATES_SQL),
    "team_tendency_trend": (features.team_tendency_trend, features.TEAM_TENDENCY_TREND_SQL),
    "situation_features": (features.situation_features, features.SITUATION_FEATURES_SQL),
    "land_season_files": (seasons.land_season_files, seasons.LAND_SEASON_FILES_SQL),
    "quarantine_feed_lines": (seasons.quarantine_feed_lines, seasons.QUARANTINE_FEED_LINES_SQL),
    "skipped_landing_files": (seasons.skipped_landing_files, seasons.SKIPPED_LANDING_FILES_SQL),
    "season_file_headers": (seasons.season_file_headers, seasons.SEASON_FILE_HEADERS_SQL),
    "clean_season_summary": (seasons.clean_season_summary, seasons.CLEAN_SEASON_SUMMARY_SQL),
    "clean_season_files": (seasons.clean_season_files, seasons.CLEAN_SEASON_FILES_SQL),
    "combine_seasons": (seasons.combine_seasons, seasons.COMBINE_SEASONS_SQL),
    "ingest_new_seasons": (seasons.ingest_new_seasons, seasons.INGEST_NEW_SEASONS_SQL),
    "season_dim": (star.season_dim, star.SEASON_DIM_SQL),
    "team_dim": (star.team_dim, star.TEAM_DIM_SQL),
    "game_dim": (star.game_dim, star.GAME_DIM_SQL),
    "play_fact": (star.play_fact, star.PLAY_FACT_SQL),
    "play_quarantine": (star.play_quarantine, star.PLAY_QUARANTINE_SQL),
    "refresh_star": (star.refresh_star, star.REFRESH_STAR_SQL),
    "append_star_twice": (star.append_star_twice, star.APPEND_STAR_TWICE_SQL),
    "clear_star": (star.clear_star, star.CLEAR_STAR_SQL),
    "load_star_modes": (star.load_star_modes, star.LOAD_STAR_MODES_SQL),
    "incremental_star_load": (star.incremental_star_load, star.INCREMENTAL_STAR_LOAD_SQL),
    "delete_season_cascade": (star.delete_season_cascade, star.DELETE_SEASON_CASCADE_SQL),
    "backfill_from_files": (star.backfill_from_files, star.BACKFILL_FROM_FILES_SQL),
    "season_list": (browse.season_list, browse.SEASON_LIST_SQL),
    "season_games": (browse.season_games, browse.SEASON_GAMES_SQL),
    "game_teams": (browse.game_teams, browse.GAME_TEAMS_SQL),
    "game_team_plays": (browse.game_team_plays, browse.GAME_TEAM_PLAYS_SQL),
    "game_labels": (browse.game_labels, browse.GAME_LABELS_SQL),
    "game_search": (browse.game_search, browse.GAME_SEARCH_SQL),
    "play_labels": (browse.play_labels, browse.PLAY_LABELS_SQL),
    "play_display_names": (browse.play_display_names, browse.PLAY_DISPLAY_NAMES_SQL),
    "team_abbr_lookup": (browse.team_abbr_lookup, browse.TEAM_ABBR_LOOKUP_SQL),
    "team_vocabulary": (prepare.team_vocabulary, prepare.TEAM_VOCABULARY_SQL),
    "feature_matrix": (prepare.feature_matrix, prepare.FEATURE_MATRIX_SQL),
    "holdout_split": (prepare.holdout_split, prepare.HOLDOUT_SPLIT_SQL),
    "balanced_weights": (prepare.balanced_weights, prepare.BALANCED_WEIGHTS_SQL),
    "stratified_folds": (prepare.stratified_folds, prepare.STRATIFIED_FOLDS_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(small_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(small_dir, f)}')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, duck, small_dir, name):
    fn, sql = CASES[name]
    df = fn(spark, small_dir)
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)
    res = duck.execute(sql)
    cols = [d[0] for d in res.description]
    want = sorted((tuple(_norm(x) for x in r) for r in res.fetchall()), key=repr)
    assert df.columns == cols
    assert got == want
