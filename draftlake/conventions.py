"""Game constants and column names shared across the library."""

TEAM_SIZE = 5
GAME_SIZE = 2 * TEAM_SIZE
POSITIONS = ("top", "jng", "mid", "bot", "sup")
SPLITS = ("train", "test")

GAME_KEY = ("source", "gameid")
GAME_LABELS = ("patch", "tier")
TEAM_COLUMNS = ("blue_champions", "red_champions")
EXAMPLE_COLUMNS = (*TEAM_COLUMNS, "result_binary")
MATCH_COLUMNS = ("league", "result", *EXAMPLE_COLUMNS)
