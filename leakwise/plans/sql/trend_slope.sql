SELECT run_id, trend_n AS n, trend_slope AS slope, trend_score FROM scored
