"""Product analytics over sessions, payments, customer feedback and forecasts.

Every function takes and returns DataFrames. The three session tables and their columns are:

- ``channels``: ``userid``, ``sessionid``, ``channel``
- ``times``: ``sessionid``, ``ts``
- ``payments``: ``sessionid``, ``amount``, ``refunded``

No key constraints are enforced, so any column may be null and rows may be duplicated.
"""
