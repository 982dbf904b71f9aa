"""streamlens: event analytics on Spark tables and streams.

Trending tags and word counts over tumbling and sliding windows, watermarked
sensor averages, count windows and running averages, event patterns such as
"a not followed by b within a time limit", task-duration analysis from logs,
graph components under edge changes, repeatable data generators, and file
and table input and output. Each job is a plain function over DataFrames
built on Spark SQL and Structured Streaming.
"""

__version__ = "0.1.0"
