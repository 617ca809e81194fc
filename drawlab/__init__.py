"""drawlab: Spark-native analytics for pick-n-of-N number game draw histories.

Everything is a DataFrame-in, DataFrame-out function.  Game specifics (ball
count, pool size, column names) live in :mod:`drawlab.spec`, so one code path
serves every game.
"""

from drawlab.spec import FIFTEEN, GAMES, SIX, GameSpec, game_spec

__all__ = ["FIFTEEN", "GAMES", "SIX", "GameSpec", "game_spec"]
