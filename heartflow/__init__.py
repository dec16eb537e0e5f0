"""heartflow: Spark jobs for a wearable heart-monitoring alert service.

Phones publish JSON readings; a relay puts them on a log topic; the
detection job parses, cleans, encodes and scores each reading and posts an
alert for every positive one; the notification side validates alerts and
turns them into push messages.  Every step here is a DataFrame
transformation that runs on executors, in batch and in Structured
Streaming alike.
"""

__version__ = "0.1.0"
