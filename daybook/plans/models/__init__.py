"""Warehouse models: staging views, the revenue mart and their audits.

They follow SQL conventions rather than the daily job's rules. Only plain spaces are trimmed,
tokens such as ``NA`` remain strings, numbers have two decimal places, casts have no fallback, and
nothing is quarantined.
"""
