"""Runnable jobs: each takes a session and the lake root holding the delivered tables.

A job reads whole tables, runs one plan with its usual parameters, and returns the result as a
DataFrame (jobs that write return what they wrote, read back). The parameters are keyword arguments,
so the same job runs other days, years, bases or families.
"""
