"""clicktally: search click-log analytics on Spark.

Parses click lines from files or a message queue, counts views per topic and
per time value, merges those counts into stored tables without double
counting, serves the dashboard's rankings, archives raw events as keyed
cells, and runs word counts with three tokenizers -- the same DataFrame
transforms for batch and streaming input.
"""

__version__ = "0.1.0"
