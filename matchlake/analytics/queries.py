"""Cricket reports over the input tables in `data_dir`.

Unless a report says otherwise, duplicate delivery rows count once, unparseable run counts are treated as 0,
and match attributes come from the latest document for each match.
"""

from pyspark.sql import DataFrame, SparkSession

from matchlake.analytics import batting, bowling, innings, players, summaries, teams
from matchlake.sources.inputs import read_input, read_inputs


def batting_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs, balls faced, boundaries and dismissal type per batter and innings."""
    return batting.build_batting_scorecards(read_input(spark, data_dir, "deliveries"))


def batting_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each player's batting per team and format: innings, runs, best score, milestones and average."""
    return batting.aggregate_career_stats(
        *read_inputs(spark, data_dir, "deliveries", "match_details")
    )


def batter_bowler_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record of every batter against every bowler they have faced."""
    return batting.matchups(read_input(spark, data_dir, "deliveries"))


def batter_recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's form before each match: rolling mean, cumulative runs and days since they last batted."""
    return batting.compute_recent_form(
        *read_inputs(spark, data_dir, "deliveries", "match_details")
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of individual batting scores per format and year."""
    return batting.estimate_score_quantiles(
        *read_inputs(spark, data_dir, "deliveries", "match_details")
    )


def bowling_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return legal balls, maidens, runs conceded, wickets and economy per bowler and innings."""
    return bowling.build_bowling_scorecards(read_input(spark, data_dir, "deliveries"))


def season_top_bowlers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten wicket-takers per season, format and gender."""
    return bowling.rank_top_wicket_takers(
        *read_inputs(spark, data_dir, "deliveries", "match_details")
    )


def fielding_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catches, stumpings and run-outs per fielder, from the JSON stored with each wicket."""
    return bowling.count_fielding_credits(read_input(spark, data_dir, "deliveries"))


def extras_conceded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the extras conceded per fielding team and season, with one column per extra type."""
    return bowling.pivot_extras_conceded(
        *read_inputs(spark, data_dir, "deliveries", "match_details")
    )


def over_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the over-by-over score of each innings, with running totals and the runs still needed in a chase."""
    return innings.compute_innings_progression(
        read_input(spark, data_dir, "deliveries")
    )


def partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each innings into batting partnerships, with their runs, length and each partner's share."""
    return innings.compute_partnerships(read_input(spark, data_dir, "deliveries"))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the head-to-head record for each pair of teams and format."""
    return teams.compute_head_to_head(read_input(spark, data_dir, "match_details"))


def event_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the points table for each event and season, breaking ties by run difference."""
    return teams.compute_standings(
        *read_inputs(spark, data_dir, "match_details", "deliveries")
    )


def toss_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the toss winner wins the match, by format and toss decision, with subtotals."""
    return teams.toss_effect(read_input(spark, data_dir, "match_details"))


def team_win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each team's longest and current win streak in each format."""
    return teams.compute_win_streaks(read_input(spark, data_dir, "match_details"))


def player_team_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the team history of each player name as validity periods with start and end dates."""
    return players.build_team_spells(
        *read_inputs(spark, data_dir, "match_players", "match_details")
    )


def group_player_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group names and registry ids linked by shared or changed names, which make name an unreliable join key."""
    return players.resolve_identity_groups(read_input(spark, data_dir, "raw_matches"))


def boundary_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fours, sixes, legal and extra balls and total runs per match and batting team."""
    return summaries.aggregate_team_scoring(read_input(spark, data_dir, "deliveries"))


def scoring_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up scoring by format, year and batting team, with subtotals and a grand total."""
    return summaries.build_scoring_rollup(
        *read_inputs(spark, data_dir, "deliveries", "match_details")
    )


def venue_scoring_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize first-innings scores and wins by the team batting first, per venue and format."""
    return summaries.build_venue_profiles(
        *read_inputs(spark, data_dir, "match_details", "deliveries")
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct matches, batters and batter-bowler pairs per team and overall, without deduplicating rows."""
    return summaries.estimate_distinct_counts(read_input(spark, data_dir, "deliveries"))


def approx_busiest_batters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the batters who account for a large share of all delivery rows, including duplicates."""
    return summaries.find_frequent_batters(read_input(spark, data_dir, "deliveries"))
