"""Tables maintained by Structured Streaming, using the same expressions as the batch jobs.

The jobs use no watermarks, because claims and coverage changes arrive months late and must still
be included. They also keep no state on the executors, so late data adds no memory overhead.
"""
