"""Streaming jobs. Every ``start_*`` function is non-blocking and returns the running query or queries.

Common arguments: the ``topic`` to read, the ``output`` directory, a ``checkpoint`` directory that must not be
shared with other jobs, the ``trigger`` interval, and the ``start`` position, which applies only to the first run.
"""
