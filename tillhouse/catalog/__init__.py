"""Product catalog: assign categories, which the exports lack, and group codes for the same item."""
