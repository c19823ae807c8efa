"""Skew-safe building blocks: grouping, ranking, sessions, running counts, components, ordered folds, paging."""
