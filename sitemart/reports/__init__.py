"""Reports on schedule, cost, equipment and safety.

Inputs are the accepted source rows cast to their warehouse types, as returned by ``Batch.loaded``.
Transactions are aggregated before joining master data to limit skew from high-volume projects.
"""
