"""gridcast: preparation, forecasting and backtesting of quarter-hour load series on Spark.

The library turns a metering feed (one row per delivered reading) and raw
day-block CSV exports into clean, regular quarter-hour series, derives
calendar, lag, rolling and horizon features from them, fits one boosted-tree
regressor per forecast step, and scores saved forecasts
against a same-time-last-week baseline.  Every step is a DataFrame
transformation that works on any number of series at once.

Sub-packages:

* ``sources``   -- table readers, the feed's current state, day-block exports,
                   forecast and model stores.
* ``functions`` -- column expressions: calendar parts, cyclic encodings, cell
                   parsing.
* ``operators`` -- grid, window, profile, zone and evaluation operators.
* ``plans``     -- end-to-end jobs built from the operators (training table,
                   training and evaluation, backtest, exploration).
* ``streaming`` -- Structured Streaming versions of the feed jobs.
"""

SLOT_MINUTES = 15
SLOTS_PER_HOUR = 4
SLOTS_PER_DAY = 96
WEEK_SLOTS = 672
HORIZON = 96
SPLIT_TS = "2023-05-01 00:00:00"
