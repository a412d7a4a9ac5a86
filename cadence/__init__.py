"""cadence: music-listening analytics on Spark.

Parses broker record logs of listen and player events, joins them to a track
catalog, scores user actions, keeps user/artist/track metrics, counts activity
in event-time windows, and maintains a price-aware track recommendation per
user, in batch and in Structured Streaming.
"""

__version__ = "0.1.0"
