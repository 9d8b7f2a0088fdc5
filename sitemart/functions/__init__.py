"""Builders for scalar and aggregate Spark SQL expressions.

Every function takes and returns SQL fragments, so one definition can be shared by DataFrame code
(through ``selectExpr`` or ``F.expr``), table specifications and catalog views. All of them compile
to built-in expressions, and none throws on invalid data in ANSI mode.
"""
