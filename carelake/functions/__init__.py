"""Column expressions: labels, masks, percentages and policy look-ups."""
