"""downfield: play-by-play analytics and play-type prediction on Spark.

The package turns raw play feeds and landed season files into cleaned play
tables, situational features, a season/team/game/play star schema and one
play-type classifier per team, using Spark DataFrames, Spark SQL and MLlib.
"""

__version__ = "0.1.0"
