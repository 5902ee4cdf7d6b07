"""Identity resolution: linking user ids that belong to the same person and applying the result to fact tables."""
