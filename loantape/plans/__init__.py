"""Composed reports over the loan tape, each grouped per deal and reporting period.

Every plan takes the tape (see ``loantape.operators.upsert``) and returns a lazy
DataFrame; nothing is collected.  Pool-level reports are one hash aggregate with
partial (map-side) aggregation, so a deal holding a large share of all rows
costs one partial row per task, not a hot reducer.
"""
