"""statefold: fold streams of user events into a keyed user-state table on Spark.

Clients post ``/user/<id>/event/<name>`` requests. ``add`` and ``delete`` travel as
framed Avro on topic ``event_schema`` and reset a user's row; every other name travels
as JSON on topic ``event`` and merges its ``details`` into the user's stored rows.
This package decodes and validates both topics, sets bad messages aside with a reason,
folds the good ones into the state table in ``seq`` order, and derives the delivery,
access-log and application-log tables around that pipeline, in batch and in
Structured Streaming alike.
"""

__all__ = ["config"]
