SELECT * EXCLUDE (is_last, is_valid, kept), NOT is_valid AS rejected FROM judged_costs WHERE is_last
