SELECT * FROM $rank_comparison
