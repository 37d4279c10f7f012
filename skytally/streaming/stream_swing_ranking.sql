SELECT * FROM $seasonal_swing_ranking
