"""Structured Streaming jobs that keep the staging table, the tape and the
delinquency KPIs current as records and documents arrive.

State lives in the partitioned tables themselves: each micro-batch merges into
the (deal, period) partitions it touches and rewrites only those, and the
merge is idempotent, so a batch replayed after a failure adds nothing and the
result does not depend on how arrivals are batched.  Progress is kept in the
query checkpoint; ``availableNow`` triggers stop the query once the input is
consumed.
"""
