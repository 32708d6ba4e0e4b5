"""Explicit schemas of the raw tables.  Reading with a fixed schema keeps types stable when a
loader delivers a file with a drifting or inferred type."""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, DoubleType, LongType, StringType, StructField, StructType,
                               TimestampType)

_S, _L, _D = StringType(), LongType(), DoubleType()

# Per-side serve statistics, in raw order; prefix ``w_`` for the winner and ``l_`` for the loser.
SERVE_STATS = ["ace", "df", "svpt", "1stIn", "1stWon", "2ndWon", "SvGms", "bpSaved", "bpFaced"]

_MATCH_FIELDS = (
    [("tourney_id", _S), ("tourney_name", _S), ("tourney_level", _S), ("draw_size", _L),
     ("league", _S), ("best_of", _L), ("surface", _S), ("match_num", _L), ("round", _S),
     ("tourney_date", DateType()), ("minutes", _L)]
    + [(f"{side}_{name}", typ) for side in ("winner", "loser")
       for name, typ in (("id", _L), ("seed", _S), ("entry", _S), ("age", _D), ("rank", _L),
                         ("rank_points", _L))]
    + [("score", _S)]
    + [(f"{p}_{s}", _L) for p in ("w", "l") for s in SERVE_STATS]
)

MATCH_RESULTS = StructType([StructField(n, t, True) for n, t in _MATCH_FIELDS])
MATCH_COLUMNS = [f.name for f in MATCH_RESULTS.fields]
MATCH_KEY = ["tourney_id", "match_num"]

PLAYER_ROSTER = StructType([StructField(n, t, True) for n, t in [
    ("player_id", _L), ("name_first", _S), ("name_last", _S), ("hand", _S), ("country", _S),
    ("gender", _S), ("birthdate", _S)]])

MATCH_CHANGES = StructType(
    [StructField("change_id", _L, True), StructField("changed_at", TimestampType(), True),
     StructField("change_type", _S, True)] + list(MATCH_RESULTS.fields))

CHAT_MESSAGES = StructType([StructField(n, t, True) for n, t in [
    ("conv_id", _L), ("turn", _L), ("role", _S), ("content", _S), ("sent_at", TimestampType())]])

TOOL_CALLS = StructType([StructField(n, t, True) for n, t in [
    ("call_id", _S), ("conv_id", _L), ("turn", _L), ("tool_name", _S), ("query", _S)]])

SEARCH_REQUESTS = StructType([StructField(n, t, True) for n, t in [
    ("request_id", _L), ("asked_at", TimestampType()), ("query_text", _S), ("round_filter", _S),
    ("tournament_filter", _S), ("level_filter", _S), ("top_k", _L)]])

SUMMARY_CALLS = StructType([StructField(n, t, True) for n, t in [
    ("call_id", _L), ("called_at", TimestampType()), ("model_id", _S), ("prompt", _S), ("status", _S), ("summary", _S)]])

SEARCH_JUDGEMENTS = StructType([StructField(n, t, True) for n, t in [
    ("judgement_id", _L), ("judged_at", TimestampType()), ("request_id", _L), ("tourney_id", _S), ("match_num", _L),
    ("relevant", BooleanType())]])

TERM_SYNONYMS = StructType([StructField(n, _S, True) for n in ["term_kind", "term_name", "synonym"]])

RAW_SCHEMAS = {
    "match_results": MATCH_RESULTS,
    "player_roster": PLAYER_ROSTER,
    "match_changes": MATCH_CHANGES,
    "chat_messages": CHAT_MESSAGES,
    "tool_calls": TOOL_CALLS,
    "search_requests": SEARCH_REQUESTS,
    "search_judgements": SEARCH_JUDGEMENTS,
    "summary_calls": SUMMARY_CALLS,
    "term_synonyms": TERM_SYNONYMS,
}
