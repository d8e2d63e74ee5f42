"""DataFrame -> DataFrame operators over the shop's tables.

Operators are lazy: they build a logical plan and leave the action to the
caller, so Catalyst can prune columns, push filters into the scan and share
exchanges across one query. Exceptions (exact rank positions, iterative
graph and clustering work) say so in their docstrings.
"""
