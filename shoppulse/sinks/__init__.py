"""Table writers that leave the same table when a batch is written twice."""
