SELECT * EXCLUDE (profile) FROM gate_verdicts WHERE profile = 'default'
