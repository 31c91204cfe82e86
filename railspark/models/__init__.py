"""Models trained on historical shop data: fares, outcomes, demand, segments and destinations."""
