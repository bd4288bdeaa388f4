"""Key columns for each entity, and default filters for published data."""

SEASON_KEY = ("sport", "season")
TEAM_KEY = (*SEASON_KEY, "team_id")
CONFERENCE_KEY = (*SEASON_KEY, "conference_id")
RECORD_KEY = (*TEAM_KEY, "conference_id")
GAME_KEY = (*SEASON_KEY, "game_id")
SIDES = ("home", "away")

FEED_KEY = ("sport", "group_id")
DOCUMENT_KEY = ("snapshot_id", *FEED_KEY)
POLLED_GAME_KEY = ("sport", "game_id")
POSITION_COLUMNS = ("event_pos", "competition_pos")
POLL_ORDER = ("snapshot_id", *POSITION_COLUMNS)

# The sports (women's and men's basketball), conference, scoreboard group and season to publish.
SPORTS = ("wbb", "mbb")
DEFAULT_CONFERENCE_ID = 10
DEFAULT_GROUP_ID = 10
CURRENT_SEASON = 2026
