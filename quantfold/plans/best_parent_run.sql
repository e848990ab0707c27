SELECT * FROM best_parent
