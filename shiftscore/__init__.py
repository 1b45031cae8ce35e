"""shiftscore: plan-versus-actual safety scorecards on Apache Spark.

The library turns raw safety-activity exports (findings, observations,
coaching sessions and oak observation records) and weekly attendance
workbooks into keyed fact tables, weekly supervisor scorecards, an overdue
watchlist, ranked department report tables and a delivery outbox.

Every operator is a function from DataFrames to a DataFrame, so Catalyst
plans each job end to end; nothing is collected to the driver except the
one-row week configuration and the size checks that guard broadcasts.
"""

__version__ = "0.1.0"
