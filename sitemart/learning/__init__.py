"""Models trained on the loaded data: cost outturn, reportable incidents and machine profiles."""
