"""Jobs: read the raw feeds at a location, build and store the deliverables.

Every job takes ``(spark, feeds_dir)`` and returns a DataFrame; jobs that store
tables do so under a fresh folder of the session's checkpoint directory.
"""
