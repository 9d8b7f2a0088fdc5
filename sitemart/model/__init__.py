"""Central definitions of the ten data sources and the star schema.

Readers, builders, audits and DDL are all driven by these definitions.
"""
