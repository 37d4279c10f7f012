SELECT * FROM $clear_springs
