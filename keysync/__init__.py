"""keysync: two-way reconciliation and synchronization of keyed tables on Spark.

Given two copies of a keyed dataset (an ERP database and a paged JSON API)
and the state saved by the previous run, keysync standardizes keys and
values, compares the copies field by field, decides from history which side
changed, and produces the inserts, updates, deletes and tombstones that
follow, with audit reports and a list of differences history cannot settle.
"""
